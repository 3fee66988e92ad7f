"""Remove exact and near-duplicate lines across a corpus using MinHash over character shingles."""

import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import with_columns_evaluated_once
from tillwatch.llm.arrays import sizes_to_offsets, iter_text_slices
from tillwatch.llm.documents import (
    document_key,
    join_document_results,
    select_keyed_texts,
    get_unused_column_name,
    text_or_empty,
    with_text,
)
from tillwatch.llm.linking import BLOCK_ITEMS, cluster_similar_items
from tillwatch.llm.shingles import SIGNATURE_FIELDS, CharacterShingles
from tillwatch.storage.scratch import Workspace, materialize

# Batch sizes within a task: bytes of text to split at a time, and lines to compute signatures for at a time.
_SPLIT_BYTES = 1 << 21
_LINES_PER_BATCH = 10_000

# A line's position: its document, line number and byte range within the text.
_POSITION_FIELDS = ["document", "number", "start", "bytes"]


def drop_duplicate_lines(
    docs: DataFrame,
    shingling: CharacterShingles = CharacterShingles(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per document with duplicate lines removed, adding ``n_lines`` and ``n_lines_removed``.

    Comparison ignores case and surrounding whitespace. Similar lines are grouped into connected components, and the
    first line of each, ordered by document and position, is kept unchanged. Blank lines are always kept and are not
    counted. Null text becomes an empty string, and a text may also end up empty if all its lines are removed.
    """
    deduped_df, counts_col = _rewrite_documents(docs, shingling, block_items)
    return deduped_df.withColumns(
        {name: F.col(counts_col)[name] for name in ("n_lines", "n_lines_removed")}
    ).drop(counts_col)


def strip_duplicate_lines(
    docs: DataFrame, shingling: CharacterShingles = CharacterShingles()
) -> DataFrame:
    """Like :func:`drop_duplicate_lines`, but omit the counts and drop documents whose lines are all removed."""
    deduped_df, counts_col = _rewrite_documents(docs, shingling, BLOCK_ITEMS)
    n_removed = F.col(counts_col)["n_lines_removed"]
    return deduped_df.filter(
        (n_removed == 0) | (n_removed < F.col(counts_col)["n_lines"])
    ).drop(counts_col)


def _rewrite_documents(
    docs: DataFrame, shingling: CharacterShingles, block_items: int
) -> tuple[DataFrame, str]:
    """Return the deduplicated documents with a struct column of line counts, and the name of that column."""
    joined_df, result_col = join_document_results(
        docs, _find_lines_to_keep(docs, shingling, block_items), "left"
    )
    lines_col, blanks_col, counts_col = (
        get_unused_column_name(docs, name) for name in ("lines", "blanks", "counts")
    )
    lines = F.col(lines_col)
    kept_indices = F.coalesce(F.col(result_col)["kept"], F.array())
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
    )
    split_df = with_columns_evaluated_once(
        joined_df, **{lines_col: F.split(text_or_empty(), "\n")}
    )
    n_lines = (F.size(lines) - F.size(blanks_col)).cast("long")
    counted_df = with_columns_evaluated_once(
        split_df, **{blanks_col: blank_indices}
    ).withColumn(
        counts_col,
        F.struct(
            n_lines.alias("n_lines"),
            (n_lines - F.size(kept_indices)).alias("n_lines_removed"),
        ),
    )
    output_lines = F.transform(
        F.sort_array(F.concat(kept_indices, blanks_col)), lambda index: lines[index]
    )
    return (
        with_text(counted_df, F.array_join(output_lines, "\n")).drop(
            result_col, lines_col, blanks_col
        ),
        counts_col,
    )


def _find_lines_to_keep(
    docs: DataFrame, shingling: CharacterShingles, block_items: int
) -> DataFrame:
    """Return each ``document`` with ``kept``, the numbers of its lines that come first in their component."""

    def add_text(items_df: DataFrame) -> DataFrame:
        # Group by document so that each text is joined once for all the lines requested from it.
        requested_df = items_df.groupBy("place.document").agg(
            F.collect_list(F.struct("id", "place")).alias("items")
        )
        distinct_docs = docs.select(
            document_key().alias("document"), "text"
        ).dropDuplicates(["document"])
        wrapped_bytes = F.array(text_or_empty().cast("binary"))

        def with_line_text(item: Column, text_bytes: Column) -> Column:
            return item.withField(
                "text",
                text_bytes.substr(item.place.start + 1, item.place.bytes).cast(
                    "string"
                ),
            )

        # Binding the bytes to a lambda variable copies them out of the row once instead of once per line.
        extracted_lines = F.transform(
            wrapped_bytes,
            lambda text_bytes: F.transform(
                "items", lambda item: with_line_text(item, text_bytes)
            ),
        )
        return requested_df.join(distinct_docs, "document").select(
            F.inline(extracted_lines[0])
        )

    texts_df = select_keyed_texts(docs)
    position_type = f"struct<document: {texts_df.schema['document'].dataType.simpleString()}, number: int, start: int, bytes: int>"
    signatures_df = texts_df.mapInArrow(
        partial(_compute_line_signatures, shingling=shingling),
        f"place {position_type}, {SIGNATURE_FIELDS}",
    )
    with Workspace(texts_df.sparkSession) as workspace:
        first_lines_df = cluster_similar_items(
            signatures_df, add_text, shingling, workspace, block_items
        ).filter("place = first")
        # A document's lines span partitions, so map-side aggregation would not help. The plain doc_id sorts fastest.
        repartitioned_df = first_lines_df.select(
            "place.document.doc_id", "place.*"
        ).repartition("document")
        kept_lines_df = repartitioned_df.groupBy("doc_id", "document").agg(
            F.collect_list("number").alias("kept")
        )
        return materialize(kept_lines_df.drop("doc_id"))


def _compute_line_signatures(
    batches: Iterable[pa.RecordBatch], shingling: CharacterShingles
) -> Iterator[pa.RecordBatch]:
    """Yield the position (``place``) and signature of every non-blank line."""
    for batch in filter(len, batches):
        document_keys = batch["document"]
        for texts in iter_text_slices(batch["text"], _SPLIT_BYTES):
            line_lists = pc.split_pattern(texts, "\n")
            lines = line_lists.flatten()
            doc_indices = line_lists.value_parent_indices().to_numpy()
            first_line_indices = line_lists.offsets.to_numpy()[doc_indices]
            line_sizes = pc.binary_length(lines).to_numpy()
            line_numbers = np.arange(len(lines)) - first_line_indices
            offsets = sizes_to_offsets(line_sizes + 1)
            positions = np.stack(
                [line_numbers, offsets[:-1] - offsets[first_line_indices], line_sizes]
            ).astype(np.int32)
            non_blank_indices = np.flatnonzero(
                pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy()
            )
            for start in range(0, len(non_blank_indices), _LINES_PER_BATCH):
                indices = non_blank_indices[start : start + _LINES_PER_BATCH]
                position_struct = pc.make_struct(
                    document_keys.take(doc_indices[indices]),
                    *positions[:, indices],
                    field_names=_POSITION_FIELDS,
                )
                yield pa.RecordBatch.from_struct_array(
                    shingling.sign(lines.take(indices))
                ).add_column(0, "place", position_struct)
            document_keys = document_keys[len(texts) :]


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(string.whitespace)) == ""
