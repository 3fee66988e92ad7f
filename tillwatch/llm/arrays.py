"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Shifts and multipliers of the MurmurHash3 and SplitMix64 finalisers, keyed by word size in bytes.
_FINALISERS = {
    4: ((16, 13, 16), (0x85EBCA6B, 0xC2B2AE35)),
    8: ((30, 27, 31), (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)),
}


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a hash finaliser to unsigned 32-bit or 64-bit values, so that each input bit affects the whole word."""
    (first_shift, *shifts), multipliers = _FINALISERS[values.itemsize]
    values = values ^ (values >> first_shift)
    for multiplier, shift in zip(multipliers, shifts):
        values *= multiplier
        values ^= values >> shift
    return values


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes to bound task memory. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    for end in [*np.flatnonzero(np.diff(end_offsets // size)) + 1, len(texts)]:
        yield texts[start:end]
        start = end


def split_distinct_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte where ``split_mask`` is true, and deduplicate segments so each is processed once.

    Returns the distinct segments, the dictionary index of each occurrence, and each text's offset into those indices.
    """
    boundaries = np.append(split_mask, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    encoded = from_byte_buffer(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch records so that no group spans multiple batches. The input must be sorted by the integer ``key``."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
