"""Queries that apply the operators to corpus tables. Each takes a Spark session and the folder containing the tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.byte_pairs import BytePairs
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.exact_duplicates import find_exact_duplicate_groups
from tillwatch.llm.lines import drop_duplicate_lines
from tillwatch.llm.near_duplicates import find_near_duplicate_groups
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.pii import find_pii, fit_pii_model
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.pii_spans import RULE_BASED_KINDS
from tillwatch.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from tillwatch.llm.sentence_pieces import load_piece_model, segment_documents
from tillwatch.llm.tables import read_table


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels of the documents that are not held out."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the quality threshold."""
    docs = _read_texts(spark, folder)
    scored = QualityClassifier.fit(docs, training_labels(spark, folder)).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(_read_texts(spark, folder), BytePairs.load())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all documents after removing lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_duplicate_lines(_read_texts(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is retained."""
    return find_near_duplicate_groups(_read_texts(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation, and whether the document is retained."""
    return find_exact_duplicate_groups(_read_texts(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII ``spans`` as ``kind:start:end``, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = _read_texts(spark, folder)
    return find_pii(docs, fit_pii_model(generate_synthetic_examples(docs))).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one decodes back to the original text."""
    model = load_piece_model()
    return segment_documents(_read_texts(spark, folder), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        (model.decode(F.col("ids")) == text_or_empty()).alias("restored"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
