"""Document fingerprinting with content-defined chunking (Xia et al., "FastCDC", 2016).

Chunk boundaries depend only on the immediately preceding bytes. An insertion or deletion therefore changes only nearby
chunks, and the containment of one text in another can be estimated from their shared chunks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwatch.llm.arrays import iter_text_slices, to_byte_buffer, mix_bits
from tillwatch.llm.documents import text_or_empty

# Each chunk is packed into one integer: its digest in the high bits and its byte length minus one in the low bits.
_LENGTH_MASK = (1 << 10) - 1
_DIGEST_MASK = (1 << 63) - 1 - _LENGTH_MASK

# The gear hash shifts by one bit per byte, so a 16-bit hash depends on the last 16 bytes.
_WINDOW_BYTES = 16
_GEAR_TABLE = mix_bits(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Chunker:
    """Splits UTF-8 text into chunks with a target size of ``2 ** bits`` bytes, bounded by 1/4 and 4 times that size.

    Normalized chunking narrows the size distribution: the boundary probability is halved before the target size and
    doubled after it. Only the last chunk of a text can be shorter than the minimum.
    """

    bits: int = 6

    def __post_init__(self):
        if not 6 <= self.bits <= 8:
            raise ValueError("chunks average 64, 128 or 256 bytes")

    def fingerprint(self, text: Column) -> Column:
        """Return the sorted, distinct chunks of a non-null text."""

        @F.arrow_udf("array<bigint>")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [
                    pa.array(self.chunk_sets(text_slice), pa.list_(pa.int64()))
                    for text_slice in slices
                ]
            )

        return compute_fingerprints(text)

    def chunk_sets(self, texts: pa.Array) -> list[list[int]]:
        """Compute the fingerprints of an Arrow array of texts. Called by :meth:`fingerprint` inside each task."""
        data, offsets = to_byte_buffer(texts)
        hashes = _compute_gear_hashes(data)
        strict_mask, loose_mask = (
            (hashes < 1 << (_WINDOW_BYTES - bits)).tobytes()
            for bits in (self.bits + 1, self.bits - 1)
        )
        content, bounds = data.tobytes(), offsets.tolist()
        return [
            sorted({*self._chunks(content, strict_mask, loose_mask, *span)})
            for span in zip(bounds, bounds[1:])
        ]

    def _chunks(
        self,
        content: bytes,
        strict_mask: bytes,
        loose_mask: bytes,
        start: int,
        stop: int,
    ) -> Iterator[int]:
        """Yield packed chunks. The minimum size covers the hash window, so no boundary depends on the previous text."""
        target_size = 1 << self.bits
        while start < stop:
            end = (
                strict_mask.find(1, start + target_size // 4 - 1, start + target_size)
                + 1
                or loose_mask.find(1, start + target_size, start + 4 * target_size) + 1
                or start + 4 * target_size
            )
            end = min(end, stop)
            yield xxh3_64_intdigest(content[start:end]) & _DIGEST_MASK | end - start - 1
            start = end


def fingerprint_documents(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Add a ``fingerprint`` column. Null or empty texts get an empty fingerprint."""
    return docs.withColumn("fingerprint", chunker.fingerprint(text_or_empty()))


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction of the ``query`` fingerprint found in ``reference``, weighted by chunk length.

    Identical texts score 1. An empty text is considered contained only in another empty text.
    """
    return F.coalesce(
        F.try_divide(
            covered_bytes(F.array_intersect(query, reference)), covered_bytes(query)
        ),
        (F.size(reference) == 0).cast("double"),
    )


def covered_bytes(fingerprint: Column) -> Column:
    """Return the total byte length of the distinct chunks."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        fingerprint,
        zero,
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK) + 1,
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the chunks as comma-separated hexadecimal numbers."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda chunk: F.hex(chunk)), ",")
    )


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = 2 * hash + gear[byte]`` at every byte, doubling the window on each pass."""
    hashes, span = _GEAR_TABLE.take(data), 1
    while span < _WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes
