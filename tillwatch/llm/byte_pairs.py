"""Byte-level BPE tokenization with a vocabulary loaded from a rank file."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    split_distinct_segments,
    sizes_to_offsets,
    iter_text_slices,
    to_byte_buffer,
)
from tillwatch.llm.tables import get_tokenizer_path

# The pre-tokenization regex that the vocabulary was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PORTION_BYTES = 1 << 23
_WORD_BYTES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class BytePairs:
    """A BPE tokenizer that appends an end-of-text token (id = vocabulary size) to every text, even an empty one."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairs":
        """Read a ``.tiktoken`` file, by default ``byte_bpe_50k.tiktoken`` in the tokenizer folder."""
        return cls(
            Path(path or get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes()
        )

    @property
    def end_of_text(self) -> int:
        return len(self.rank_file.splitlines())

    def count(self, text: Column) -> Column:
        """Return the token count of a non-null text."""
        rank_file = self.rank_file

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens, word_indices, text_offsets in _tokenize_distinct_words(
                batches, rank_file
            ):
                yield pa.array(
                    np.diff(
                        sizes_to_offsets(
                            tokens.value_lengths().to_numpy()[word_indices]
                        )[text_offsets]
                    )
                    + 1
                )

        return count_tokens(text)

    def encode(self, text: Column) -> Column:
        """Return the token ids of a non-null text."""
        rank_file = self.rank_file

        @F.arrow_udf("array<int>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens, word_indices, text_offsets in _tokenize_distinct_words(
                batches, rank_file
            ):
                ordered_tokens = tokens.take(word_indices)
                yield pa.ListArray.from_arrays(
                    ordered_tokens.offsets.take(text_offsets), ordered_tokens.values
                )

        return F.array_append(encode_batches(text), self.end_of_text)


def _tokenize_distinct_words(
    batches: Iterator[pa.Array], rank_file: bytes
) -> Iterator[tuple]:
    """Yield the output of ``split_distinct_segments``, with each distinct word replaced by its token ids.

    A space before a non-whitespace character always starts a new regex match, so it is safe to split texts there.
    """
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encode = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    for batch in batches:
        for texts in iter_text_slices(batch, _PORTION_BYTES):
            data, offsets = to_byte_buffer(texts)
            is_boundary = (data == ord(" ")) & ~_MAY_BEGIN_SPACE[np.roll(data, -1)]
            distinct_words, word_indices, text_offsets = split_distinct_segments(
                data, offsets, is_boundary
            )
            word_batches = (
                words.to_pylist()
                for words in iter_text_slices(
                    distinct_words.cast(pa.string()), _WORD_BYTES_AT_ONCE
                )
            )
            tokens = pa.concat_arrays(
                [
                    pa.array(map(encode, words), pa.list_(pa.int32()))
                    for words in word_batches
                ]
            )
            yield tokens, word_indices, text_offsets
