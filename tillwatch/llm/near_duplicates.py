"""Detect near-duplicate documents using HyperMinHash over word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import join_document_results, select_keyed_texts
from tillwatch.llm.linking import BLOCK_ITEMS, cluster_similar_items
from tillwatch.llm.shingles import WordShingles
from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import Workspace, materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    shingling: WordShingles = WordShingles(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag.

    LSH bands of compressed registers generate candidate pairs, which are filtered by the collision-corrected estimate
    and then verified on their full shingle sets. ``component_id`` is the minimum id reachable over verified edges,
    and only that document is kept. A null, empty or blank text has no shingles, matches nothing and is kept.
    Duplicate rows count once. A document with a null id is kept only if its group has no other; its ``component_id``
    is then null.
    """
    return _cluster_documents(docs, shingling, block_items).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingling: WordShingles = WordShingles()
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicate_groups` keeps."""
    deduped_df, result_col = join_document_results(
        docs,
        _cluster_documents(docs, shingling, BLOCK_ITEMS).filter("kept"),
        "left_semi",
    )
    return deduped_df.drop(result_col)


def _cluster_documents(
    docs: DataFrame, shingling: WordShingles, block_items: int
) -> DataFrame:
    texts_df = select_keyed_texts(docs).withColumnRenamed("document", "place")

    def add_text(items_df: DataFrame) -> DataFrame:
        return items_df.join(texts_df.dropDuplicates(["place"]), "place")

    with Workspace(docs.sparkSession) as workspace:
        signatures_df = workspace.store(
            texts_df.withColumn("signed", shingling.signed(F.col("text"))).select(
                "place", "signed.*"
            )
        )
        clusters_df = cluster_similar_items(
            signatures_df.filter("size > 0"),
            add_text,
            shingling,
            workspace,
            block_items,
        )
        representative = F.coalesce("first", "place")
        return materialize(
            join_lookup(
                signatures_df.drop("signature").distinct(),
                clusters_df.drop("place"),
                "digest",
                "left",
            ).select(
                F.col("place").alias("document"),
                F.col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                (representative == F.col("place")).alias("kept"),
            )
        )
