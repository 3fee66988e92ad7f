"""Split texts into passages and extract a fixed-length vector of language-agnostic frequency features from each."""

import string

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    to_byte_buffer,
    mix_bits,
)

PASSAGE_BYTES = 512

# Byte classes. All unlisted bytes (ASCII symbols and control characters) form one additional class.
_BYTE_CLASSES = (
    b" \t\r\v\f",
    b"\n",
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    bytes(range(0x80, 0x100)),
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_WHITE_CLASSES = 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

_LONGEST_WORD = 20
_WORD_BUCKETS = 256
_SUMMARIES = 5
FEATURE_COUNT = 256 + _CLASS_COUNT**2 + _LONGEST_WORD + _WORD_BUCKETS + _SUMMARIES


def describe_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of :data:`FEATURE_COUNT` uint8 features per passage, and each text's passage count (at least one).

    Each text is split evenly into passages of at most :data:`PASSAGE_BYTES` bytes. The features are square roots of
    the relative frequencies of bytes, byte-class bigrams, word lengths, hashed words, and repeated words and trigrams.
    """
    data, offsets = to_byte_buffer(texts)
    text_lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    passage_to_text = np.repeat(np.arange(len(texts)), passage_counts)
    passage_sizes = (
        text_lengths[passage_to_text]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
    ) // passage_counts[passage_to_text]
    byte_to_passage = np.repeat(np.arange(len(passage_sizes)), passage_sizes)

    def compute_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = (
            np.bincount(
                passage_ids * n_bins + values, minlength=len(passage_sizes) * n_bins
            )
            .reshape(-1, n_bins)
            .astype(np.float32)
        )
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    classes = _BYTE_TO_CLASS.take(data)
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    prev_classes[offsets[:-1][text_lengths > 0]] = next_classes[
        offsets[1:][text_lengths > 0] - 1
    ] = 0
    word_starts = np.flatnonzero(
        (classes >= _WHITE_CLASSES) & (prev_classes < _WHITE_CLASSES)
    )
    word_ends = (
        np.flatnonzero((classes >= _WHITE_CLASSES) & (next_classes < _WHITE_CLASSES))
        + 1
    )
    word_hashes = _hash_words(data, word_starts, word_ends)
    word_to_passage = byte_to_passage[word_starts]
    repetition_masks = _flag_repetitions(
        word_hashes, word_to_passage, passage_to_text[word_to_passage]
    )

    features = np.hstack(
        [
            compute_frequencies(byte_to_passage, data, 256),
            compute_frequencies(
                byte_to_passage, prev_classes * _CLASS_COUNT + classes, _CLASS_COUNT**2
            ),
            compute_frequencies(
                word_to_passage,
                np.minimum(word_ends - word_starts, _LONGEST_WORD) - 1,
                _LONGEST_WORD,
            ),
            compute_frequencies(
                word_to_passage,
                (word_hashes % _WORD_BUCKETS).astype(np.int64),
                _WORD_BUCKETS,
            ),
            *[
                compute_frequencies(word_to_passage, mask, 2)[:, 1:]
                for mask in repetition_masks
            ],
            (passage_sizes / PASSAGE_BYTES).astype(np.float32)[:, None],
        ]
    )
    return (np.sqrt(features) * 255 + 0.5).astype(np.uint8), passage_counts


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word from its first byte and its byte bigrams."""
    bigram_hashes = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(
        0x9E3779B1
    )
    prefix_sums = sizes_to_offsets(bigram_hashes ^ bigram_hashes >> 15)
    return mix_bits(
        (prefix_sums[ends - 1] - prefix_sums[starts] + data[starts]).astype(np.uint64)
    )


def _flag_repetitions(
    word_hashes: np.ndarray, passage_ids: np.ndarray, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Return four per-word repetition masks.

    They flag words that equal the previous word, occurred earlier in the passage, end a trigram seen earlier in the
    passage, and end a trigram seen earlier in the text.
    """
    is_same_text = np.diff(text_ids, prepend=-1) == 0
    prev_hashes = np.roll(word_hashes, 1) * is_same_text
    trigram_hashes = mix_bits(
        word_hashes + 3 * prev_hashes + 5 * np.roll(prev_hashes, 1) * is_same_text
    )
    return [
        word_hashes == prev_hashes,
        _flag_seen_in_scope(passage_ids, word_hashes),
        _flag_seen_in_scope(passage_ids, trigram_hashes),
        _flag_seen_in_scope(text_ids, trigram_hashes),
    ]


def _flag_seen_in_scope(scope_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    keys = scope_ids << 32 | (hashes >> 32).astype(np.int64)
    is_duplicate = np.ones(len(keys), bool)
    order = np.argsort(keys)
    if len(keys):
        is_duplicate[
            np.minimum.reduceat(order, np.flatnonzero(np.diff(keys[order], prepend=-1)))
        ] = False
    return is_duplicate
