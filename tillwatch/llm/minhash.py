"""MinHash signatures for estimating Jaccard similarity, and LSH banding for finding candidate pairs."""

from dataclasses import dataclass
from functools import cache
from typing import ClassVar

import numpy as np

from tillwatch.llm.arrays import mix_bits

# A HyperMinHash register stores the leading-zero count in six bits, followed by the bits after the leading one.
_MANTISSA_BITS = 10

# Reject a pair only if its estimate is this many standard errors too low: a 1e-6 false-negative rate at the threshold.
_TOLERANCE_SIGMAS = 5.2


@dataclass(frozen=True)
class MinHash:
    """Builds signatures of ``bands * rows`` 16-bit registers, each holding the low bits of a bucket's minimum hash."""

    bands: int
    rows: int

    # The dtype of element hashes, and the number of low bits compared to find a bucket's minimum.
    word: ClassVar[type] = np.uint32
    value_bits: ClassVar[int] = 24

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def signatures(self, hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set from the concatenated ``hashes`` of all sets."""
        minima = _compute_bucket_minima(
            hashes.astype(self.word, copy=False),
            set_sizes,
            self.registers,
            self.value_bits,
        )
        return self._compressed(minima).astype(np.uint16)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a 64-bit key for each band of each signature."""
        banded = signatures.reshape(-1, self.bands, self.rows)
        keys = mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix_bits(keys + banded[:, :, row])
        return keys.view(np.int64)

    def estimate(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        """Estimate each pair's similarity as the fraction of matching registers, corrected for random collisions."""
        collision_rate = self._collision_rate(size_a, size_b)
        return (np.count_nonzero(a == b, axis=1) / self.registers - collision_rate) / (
            1 - collision_rate
        )

    def may_reach(
        self,
        threshold: float,
        a: np.ndarray,
        b: np.ndarray,
        size_a: np.ndarray,
        size_b: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs whose estimate is close enough to the threshold to need exact verification."""
        lower_bound = (
            threshold
            - _TOLERANCE_SIGMAS * (threshold * (1 - threshold) / self.registers) ** 0.5
        )
        # The collision correction can only lower an estimate, so apply it only where the raw match rate passes.
        is_candidate = np.count_nonzero(a == b, axis=1) >= lower_bound * self.registers
        is_candidate[is_candidate] = (
            self.estimate(
                a[is_candidate],
                b[is_candidate],
                size_a[is_candidate],
                size_b[is_candidate],
            )
            >= lower_bound
        )
        return is_candidate

    def _compressed(self, minima: np.ndarray) -> np.ndarray:
        return minima & 0xFFFF

    def _collision_rate(self, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        return np.full(len(size_a), 2.0**-16)


@dataclass(frozen=True)
class HyperMinHash(MinHash):
    """MinHash variant that stores each minimum as a compact float (Yu and Weber, "HyperMinHash", 2017)."""

    word: ClassVar[type] = np.uint64
    value_bits: ClassVar[int] = 40

    def _compressed(self, minima: np.ndarray) -> np.ndarray:
        fraction, bit_length = np.frexp((minima | 1).astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
        return (self.value_bits - bit_length) << _MANTISSA_BITS | mantissa

    def _collision_rate(self, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Return the probability that a register matches between two disjoint sets of these sizes.

        A bucket's minimum follows an exponential distribution truncated at 1, whose rate is the set's load per bucket.
        For each leading-zero count, the product of the two densities is integrated and multiplied by the mantissa step.
        """
        load_a = size_a / self.registers
        load_b = size_b / self.registers
        total_load = load_a + load_b
        lower_bounds = 0.5 ** np.arange(1, self.value_bits - _MANTISSA_BITS)
        tail_probs = np.exp(-np.outer(total_load, lower_bounds))
        overlap = (tail_probs - tail_probs**2) @ lower_bounds / (1 << _MANTISSA_BITS)
        return (
            overlap
            * load_a
            * load_b
            / (total_load * np.expm1(-load_a) * np.expm1(-load_b))
        )


def _compute_bucket_minima(
    hashes: np.ndarray, set_sizes: np.ndarray, n_buckets: int, value_bits: int
) -> np.ndarray:
    """Hash each set's elements into buckets and return the minimum value per bucket.

    A set that leaves buckets empty is rehashed with new hash functions, whose values sort after all earlier ones
    (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017). A large set is therefore hashed once, while a
    small one still gets a full signature that is as reliable as one built from independent permutations.
    """
    dtype = hashes.dtype
    value_mask = (1 << value_bits) - 1
    empty_sentinel = np.iinfo(dtype).max
    half_bits = 4 * dtype.itemsize
    minima = np.full((len(set_sizes), n_buckets), empty_sentinel, dtype)
    pending_sets = np.flatnonzero(set_sizes)
    n_rounds = 0
    while len(pending_sets):
        multipliers, offsets, ranks = _next_hash_rounds(n_rounds, dtype, value_bits)
        round_hashes = hashes * multipliers
        # Without an offset, a hash of zero would map to the same bucket for every multiplier.
        round_hashes += offsets
        bucket_indices = round_hashes >> half_bits
        bucket_indices *= n_buckets
        bucket_indices >>= half_bits
        bucket_indices += (
            (pending_sets * n_buckets).astype(dtype).repeat(set_sizes[pending_sets])
        )
        round_hashes &= value_mask
        round_hashes |= ranks
        np.minimum.at(
            minima.reshape(-1),
            bucket_indices.reshape(-1).astype(np.intp),
            round_hashes.reshape(-1),
        )

        has_empty_bucket = (minima[pending_sets] == empty_sentinel).any(axis=1)
        pending_sets, hashes, n_rounds = (
            pending_sets[has_empty_bucket],
            hashes[has_empty_bucket.repeat(set_sizes[pending_sets])],
            n_rounds + len(multipliers),
        )
    return minima & value_mask


@cache
def _next_hash_rounds(dealt: int, word: np.dtype, value_bits: int) -> list[np.ndarray]:
    """Return column vectors of multipliers, offsets and ranks for the next batch of hash rounds.

    ``dealt`` is the number of rounds already completed; the batch size grows with it.
    """
    rounds = np.arange(dealt, dealt + 1 + dealt // 2, dtype=np.uint64)[:, None]
    ranks = np.minimum(rounds, (np.iinfo(word).max >> value_bits) - 1) << value_bits
    return [
        column.astype(word)
        for column in (mix_bits(rounds + 1) | 1, mix_bits(~rounds), ranks)
    ]
