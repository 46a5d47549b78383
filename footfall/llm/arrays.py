"""Words, windows and hashes of many texts at once, as flat arrays. These run inside tasks."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of each length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets, which must span all values."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in at least one of the half-open intervals."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The values between each two offsets as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and their offsets. Null counts as empty."""
    _, offsets, data = (
        whole := strings.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    if not len(whole):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(whole) + 1, whole.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of `raw_bytes`, without a copy of the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """The code points of valid UTF-8."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers in which every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of unsigned 64-bit integers."""
    return mix64((first + np.uint64(1)) * _GOLDEN_GAMMA + second)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process: a sum over its 8-byte blocks."""
    data, offsets = to_byte_buffer(strings)
    lengths = np.diff(offsets)
    blocks = lengths // 8 + 1
    skipped = 8 * concat_ranges(0, blocks)
    remaining = np.repeat(lengths, blocks) - skipped
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at_every_byte = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    content = at_every_byte[np.repeat(offsets[:-1], blocks) + skipped]
    content &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    hashes = hash_pairs(remaining.astype(np.uint64), mix64(content))
    return segment_sums(hashes, lengths_to_offsets(blocks))


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """One value per window of `width` values, by doubling. The parts combined may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first << 32 | second, return_inverse=True)[1]


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end, and how many each text has."""

    flat: pa.StringArray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts at ASCII white space. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            words.flatten(),
            words.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """Where each text's words start, and where the last text's end."""
        return lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text to which each word belongs."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which `width` consecutive words of one text begin."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_ranks(self, width: int) -> np.ndarray:
        """A number per window start, equal exactly for equal word sequences, found by sorting."""
        ids = self.flat.dictionary_encode().indices.to_numpy().astype(np.int64)
        return reduce_windows(ids, width, _rank_pairs)[self.window_starts(width)]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Stretches of words, each as one string with single spaces."""
        chosen = self.flat.take(concat_ranges(starts, lengths))
        return pc.binary_join(to_list_array(chosen, lengths_to_offsets(lengths)), " ")
