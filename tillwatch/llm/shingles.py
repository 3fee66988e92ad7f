"""Word and character shingling (overlapping n-grams), and Jaccard similarity between shingle sets."""

import hashlib
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwatch.llm.arrays import (
    from_byte_buffer,
    sizes_to_offsets,
    iter_text_slices,
    mix_bits,
)
from tillwatch.llm.minhash import HyperMinHash, MinHash

SIGNATURE_FIELDS = "digest binary, size bigint, signature binary"

# Bytes of text hashed per batch, small enough to keep the arrays in the CPU cache.
_SLICE_BYTES = 1 << 17

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Shingling(ABC):
    """Base class for splitting texts into shingles of ``width`` tokens.

    A shorter text yields one shingle, and a text without tokens yields none. Two texts are similar if the Jaccard
    similarity of their shingle sets is at least ``percent`` percent.
    """

    width: int
    percent: int
    sketch: MinHash

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one token, and the threshold is 1 to 100 percent"
            )

    @abstractmethod
    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, collision-free token IDs of all texts, and the token count per text."""

    @abstractmethod
    def _hashed(
        self, texts: pa.Array, dtype: type
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return the normalised texts, their concatenated shingle hashes as ``dtype``, and the hash count per text."""

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle IDs. IDs are collision-free, but only comparable within one call."""
        tokens, lengths = self._tokens(texts)
        shingle_ids, sizes = self._inside(_encode_ngrams(tokens, self.width), lengths)
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingle_ids[start:end].sort()
        is_first = np.ones(len(shingle_ids) + 1, bool)
        is_first[1:-1] = shingle_ids[1:] != shingle_ids[:-1]
        is_first[offsets] = True
        first_indices = np.flatnonzero(is_first[:-1])
        distinct_ids = shingle_ids[first_indices]
        return [
            distinct_ids[start:end]
            for start, end in pairwise(np.searchsorted(first_indices, offsets).tolist())
        ]

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two sets from the same :meth:`exact_sets` call meet the Jaccard threshold."""
        combined = np.concatenate([a, b])
        combined.sort(kind="stable")
        intersection = np.count_nonzero(combined[1:] == combined[:-1])
        return intersection > 0 and 100 * intersection >= self.percent * (
            len(a) + len(b) - intersection
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``digest``, shingle count (``size``) and MinHash ``signature`` of each normalised text."""

        def compute_batch_signatures(batch: pa.Array) -> pa.Array:
            normalised_texts, hashes, sizes = self._hashed(batch, self.sketch.word)
            signatures = self.sketch.signatures(hashes, sizes)
            digests = pa.array(
                [hashlib.blake2b(text).digest()[:16] for text in normalised_texts],
                pa.binary(),
            )
            packed = from_byte_buffer(
                signatures, np.arange(len(batch) + 1) * 2 * self.sketch.registers
            )
            return pa.StructArray.from_arrays(
                [digests, pa.array(sizes), packed], ["digest", "size", "signature"]
            )

        return pa.concat_arrays(
            [
                compute_batch_signatures(batch)
                for batch in iter_text_slices(texts, _SLICE_BYTES)
            ]
        )

    def signed(self, text: Column) -> Column:
        """Apply :meth:`sign` to a text column and return a struct column."""

        @F.arrow_udf(SIGNATURE_FIELDS)
        def signature(texts: pa.Array) -> pa.Array:
            return self.sign(texts)

        return signature(text)

    def hashes(self, text: Column) -> Column:
        """Return an array column with a 64-bit hash of each distinct shingle in the text."""

        @F.arrow_udf("array<bigint>")
        def shingle_hashes(texts: pa.Array) -> pa.Array:
            hashed_batches = (
                self._hashed(batch, np.uint64)
                for batch in iter_text_slices(texts, _SLICE_BYTES)
            )
            return pa.concat_arrays(
                [
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(sizes), hashes.view(np.int64)
                    )
                    for _, hashes, sizes in hashed_batches
                ]
            )

        return F.array_distinct(shingle_hashes(text))

    def _runs(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a rolling hash of every n-gram. Each text must be empty or have at least ``width`` tokens."""
        hashes, hashed_width = tokens, 1
        while hashed_width < self.width:
            step = min(hashed_width, self.width - hashed_width)
            extended_hashes = hashes[:-step] * pow(
                _ODD_MULTIPLIER, hashed_width, 256**tokens.itemsize
            )
            extended_hashes += hashes[step:]
            hashes = extended_hashes
            hashed_width = hashed_width + step
        return self._inside(mix_bits(hashes), lengths)

    def _inside(
        self, ngrams: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams that do not cross a text boundary, and their count per text."""
        is_within_text = np.ones(lengths.sum(), bool)
        is_within_text[
            np.cumsum(lengths[lengths > 0])[:, None] - np.arange(1, self.width)
        ] = False
        return ngrams[is_within_text[: len(ngrams)]], np.maximum(
            lengths - self.width + 1, 0
        )


@dataclass(frozen=True)
class WordShingles(Shingling):
    """Word n-grams, split on ASCII whitespace with only A-Z lowercased. ``size`` counts distinct shingles.

    The default LSH bands miss about one pair in a million at the threshold, and fewer above it.
    """

    width: int = 5
    percent: int = 75
    sketch: MinHash = HyperMinHash(bands=50, rows=5)

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = [
            self._words(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        encoded = pa.array(
            chain.from_iterable(words), pa.large_binary()
        ).dictionary_encode()
        return encoded.indices.to_numpy(), np.fromiter(map(len, words), np.int64)

    def _hashed(
        self, texts: pa.Array, dtype: type
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        words = [
            self._words(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        tokens = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        hashes, sizes = self._runs(
            tokens.astype(dtype, copy=False), np.fromiter(map(len, words), np.int64)
        )
        hash_sets = [
            _deduplicate_sorted(text_hashes)
            for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        return (
            list(map(b" ".join, words)),
            np.concatenate(hash_sets),
            np.fromiter(map(len, hash_sets), np.int64),
        )

    def _words(self, text: bytes) -> list[bytes]:
        """Split into lowercase words, padding a short, non-blank text to ``width`` with empty tokens."""
        words = text.lower().split()
        return (
            words + [b""] * (self.width - len(words))
            if 0 < len(words) < self.width
            else words
        )


@dataclass(frozen=True)
class CharacterShingles(Shingling):
    """Character n-grams of a single trimmed, lowercased line. ``size`` counts shingles including duplicates.

    A width of seven is enough for long, unrelated lines in the same language to share few shingles. The default LSH
    bands give 99.8% recall at the threshold, and 99.99% at 85% similarity.
    """

    width: int = 7
    percent: int = 80
    sketch: MinHash = MinHash(bands=16, rows=5)

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _to_code_points(self._lines(texts))

    def _hashed(
        self, texts: pa.Array, dtype: type
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        lines = self._lines(texts)
        tokens, lengths = _to_code_points(lines)
        return [line.encode() for line in lines], *self._runs(
            tokens.astype(dtype, copy=False), lengths
        )

    def _lines(self, texts: pa.Array) -> list[str]:
        """Trim and lowercase lines, padding non-empty ones to ``width`` with newlines, which no line can contain."""
        trimmed = pc.ascii_trim_whitespace(texts).to_numpy(zero_copy_only=False)
        return [line and line.lower().ljust(self.width, "\n") for line in trimmed]


def _to_code_points(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32), np.fromiter(
        map(len, lines), np.int64
    )


def _encode_ngrams(tokens: np.ndarray, width: int) -> np.ndarray:
    """Encode each n-gram as an integer whose digits are its ``width`` tokens. Unlike a hash, this cannot collide.

    If another digit would overflow, the partial codes are first compacted by dictionary encoding.
    """
    digits = tokens.astype(np.int64)
    base = int(tokens.max(initial=0)) + 1
    if base**width >= 2**63:
        is_used = np.bincount(digits) > 0
        digits = (np.cumsum(is_used) - 1)[digits]
        base = int(is_used.sum())
    num_ngrams = max(len(digits) - width + 1, 0)
    codes = digits[:num_ngrams].copy()
    upper_bound = base
    for offset in range(1, width):
        if upper_bound * base >= 2**63:
            encoded = pa.array(codes).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.int64)
            upper_bound = len(encoded.dictionary)
        codes *= base
        codes += digits[offset : offset + num_ngrams]
        upper_bound *= base
    return codes


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
