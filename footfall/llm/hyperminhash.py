"""HyperMinHash sketches of word shingles (Yu and Weber, 2020).

Shingle hashes are partitioned into buckets. Each bucket stores its minimum in a floating-point
encoding (a leading-zero count and a few mantissa bits), so a register takes 16 bits instead of 64.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    Words,
    from_byte_buffer,
    hash_pairs,
    hash_strings,
    lengths_to_offsets,
    reduce_windows,
    concat_ranges,
    to_struct_array,
)

BUCKET_BITS, ZERO_BITS, MANTISSA_BITS = 8, 5, 10
NUM_BUCKETS = 1 << BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

# The top bit of a register flags an empty bucket that was filled from another one for LSH banding.
_DENSIFIED_FLAG = 1 << ZERO_BITS + MANTISSA_BITS
_EMPTY_BUCKET = np.iinfo(np.uint64).max
_INDEXES = np.arange(NUM_BUCKETS, dtype=np.uint64)
_DENSIFICATION_ORDER = np.argsort(hash_pairs(_INDEXES[:, None], _INDEXES), axis=0)
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. `percent` is the minimum Jaccard similarity of two shingle sets.

    `miss_chance` is the false negative rate allowed for a pair exactly at the threshold. It applies
    separately to LSH banding and to the Jaccard estimate, and drops sharply above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH (bands, registers per band), using the longest bands that meet `miss_chance`."""
        for rows in range(16, 0, -1):
            for bands in range(1, NUM_BUCKETS // rows + 1):
                if (1 - (self.percent / 100) ** rows) ** bands <= self.miss_chance:
                    return bands, rows
        raise ValueError(
            f"{NUM_BUCKETS} registers cannot find pairs of only {self.percent}%"
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set: one shingle if the text is too short, none if blank."""
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def _shingle_hashes(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the shingle count of each text."""
    words = Words.of(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = hash_strings(words.flat)
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return (
        reduce_windows(padded, width, hash_pairs)[concat_ranges(offsets[:-1], counts)],
        counts,
    )


def _compress_minima(minima: np.ndarray) -> np.ndarray:
    within_bucket = minima << np.uint64(BUCKET_BITS) >> np.uint64(64 - 52)
    fraction, exponent = np.frexp((within_bucket + 0.5) / 2**52)
    leading_zeros = np.minimum(-exponent, (1 << ZERO_BITS) - 1)
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    return (leading_zeros << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def _build_registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one row of registers per text.

    Short texts leave buckets empty, which would make their bands collide. Densification fills each
    empty bucket from the first non-empty one in its own probe order (Shrivastava, 2017).
    """
    minima = np.full((len(counts), NUM_BUCKETS), _EMPTY_BUCKET)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    flat_indices = np.repeat(np.arange(len(counts)) * NUM_BUCKETS, counts) + buckets
    np.minimum.at(minima.ravel(), flat_indices, hashes)
    registers = _compress_minima(minima)
    rows, empty_buckets = np.nonzero((minima == _EMPTY_BUCKET) & (counts > 0)[:, None])
    for source_buckets in _DENSIFICATION_ORDER:
        probed = minima[rows, source_buckets[empty_buckets]]
        found = probed != _EMPTY_BUCKET
        rehashed = hash_pairs(probed[found], _INDEXES[empty_buckets[found]]).astype(
            REGISTER_DTYPE
        )
        registers[rows[found], empty_buckets[found]] = rehashed | _DENSIFIED_FLAG
        rows = rows[~found]
        empty_buckets = empty_buckets[~found]
    return registers


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sketch(texts: pa.StringArray, shingle_words: int) -> pa.StructArray:
    """Return each text's `n_shingles`, a `digest` of its shingle set, and `registers` as bytes."""
    hashes, counts = _shingle_hashes(texts, shingle_words)
    hash_sets = list(
        map(_unique_hashes, np.split(hashes, lengths_to_offsets(counts)[1:])[:-1])
    )
    byte_offsets = np.arange(len(texts) + 1) * NUM_BUCKETS * REGISTER_DTYPE.itemsize
    return to_struct_array(
        n_shingles=np.array(list(map(len, hash_sets)), np.int64),
        digest=pa.array(
            [blake2b(s, digest_size=16).digest() for s in hash_sets], pa.binary()
        ),
        registers=from_byte_buffer(_build_registers(hashes, counts), byte_offsets),
    )


def estimate_jaccard(
    registers: np.ndarray, set_sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's Jaccard estimate and the number of non-empty buckets it is based on.

    Short registers can also match by chance. The expected number of such collisions is derived
    from the two set sizes and subtracted from the match count.
    """
    bounds = 0.5 ** np.arange((1 << ZERO_BITS) + 1) / NUM_BUCKETS
    zeros_pmf = np.diff(np.exp(set_sizes[:, None] * np.log1p(-bounds)))
    collisions = (
        (zeros_pmf @ zeros_pmf.T)[left, right] * NUM_BUCKETS / (1 << MANTISSA_BITS)
    )
    n_matches, n_filled = np.zeros((2, len(left)))
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        lhs = registers[left[batch]]
        rhs = registers[right[batch]]
        filled = lhs & rhs < _DENSIFIED_FLAG
        n_matches[batch], n_filled[batch] = (filled & (lhs == rhs)).sum(
            axis=1
        ), filled.sum(axis=1)
    return (n_matches - collisions) / n_filled, n_filled


def find_candidate_pairs(
    registers: np.ndarray,
    set_sizes: np.ndarray,
    pair_mask: np.ndarray,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return `pair_mask` pairs that share a band and may meet the threshold, most similar first."""
    bands, rows = config.banding
    hashed = hash_pairs(registers.astype(np.uint64), _INDEXES)
    band_keys = hashed[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2)
    left, right = np.nonzero(
        np.triu(pair_mask & (band_keys[:, None] == band_keys).any(axis=2), 1)
    )
    estimates, n_filled = estimate_jaccard(registers, set_sizes, left, right)
    # Hoeffding bound on how far an estimate can fall below the true similarity.
    error_margin = np.sqrt(-math.log(config.miss_chance) / (2 * n_filled))
    order = np.argsort(-estimates)
    order = order[(estimates + error_margin >= config.percent / 100)[order]]
    return left[order], right[order]
