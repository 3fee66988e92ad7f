"""The document model shared by all operators: a row with an integer ``doc_id`` and a ``text``.

Null text is treated as empty. Rows that match on both columns are the same document. Rows with different texts are
distinct documents even if their ids are equal or null, and null ids sort last. Other columns are never read. When an
operator passes them through, any column it adds overwrites an existing column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> Column:
    """Build a non-null, sortable key that identifies a document.

    Its type exactly matches the type read back from Parquet. Otherwise a join would add a cast and an extra shuffle.
    """
    key = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(F.coalesce("text", F.lit("")))
    )
    return key.cast("struct<anonymous: boolean, doc_id: bigint, version: bigint>")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key (as ``document``) and the ``text`` of every row."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Deduplicate documents and join ``results`` as a struct column. Return the DataFrame and that column's name.

    ``results`` has its join key in ``document``. Duplicates are merged before the shuffle, which the join then reuses.
    """
    key_col = get_unused_column_name(docs, "document")
    result_col = get_unused_column_name(docs, "found")
    result_structs = results.select(
        F.col("document").alias(key_col),
        F.struct(*results.drop("document").columns).alias(result_col),
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(result_structs, key_col, how)
        .drop(key_col),
        result_col,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )
