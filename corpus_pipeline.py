"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus table directory. Every stage except
the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.byte_pairs import BytePairs
from tillwatch.llm.lines import strip_duplicate_lines
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.pii import fit_pii_model, redact_pii
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.quality import QualityClassifier
from tillwatch.llm.queries import training_labels
from tillwatch.llm.tables import read_table
from tillwatch.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and drop any it rejects. Null text is treated as empty."""
    return QualityClassifier.fit(docs, training_labels(spark, sf_dir)).keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines. Documents that lose every line are dropped; those that had no lines are kept."""
    return strip_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Empty texts never count as duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return redact_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document, including empty ones, a position in a training sequence."""
    return pack_documents(docs, BytePairs.load())


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
