"""Byte-level BPE encoding and decoding that matches the output of the tiktoken library.

Neither direction requires a shuffle. The vocabulary is broadcast, and each worker caches the
encodings of the pieces it has merged.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    from_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    to_struct_array,
)
from footfall.llm.batches import make_sliced_udf
from footfall.llm.frames import with_struct_fields
from footfall.llm.pretokenize import piece_offsets

CACHED_PIECES = 1 << 17

# Pieces up to this length use the vectorized merge, which is quadratic in piece length. Longer
# pieces use an equivalent heap-based merge and are not cached.
SHORT_PIECE_BYTES = 64

_NO_MERGE = np.iinfo(np.int32).max


class BytePairVocabulary:
    """A BPE vocabulary. A token's rank is its id, and lower-ranked merges are applied first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        # Each token encodes to its own id. These entries are pinned at the front of the cache.
        self._pieces = pa.array(list(ranks), pa.binary())
        self._encodings = to_list_array(
            pa.array(ranks.values(), pa.int32()), np.arange(len(ranks) + 1)
        )

    @classmethod
    def load(cls, path: str) -> "BytePairVocabulary":
        """Load a local `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of mergeable id pairs, and their ranks with a trailing `_NO_MERGE` sentinel."""
        pairs = {
            self.ranks[token[:split]] * _NO_MERGE + self.ranks[token[split:]]: rank
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        }
        return pd.Index(list(pairs), dtype="int64"), np.array(
            [*pairs.values(), _NO_MERGE]
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pairs
        return ranks[pairs.get_indexer(left * _NO_MERGE + right)]

    def _merge_short(
        self, pieces: pa.BinaryArray
    ) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Merge each piece's lowest-ranked pair per step; yield finished pieces' indices and ids."""
        data, offsets = to_byte_buffer(pieces)
        ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])[data]
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        active = np.arange(len(pieces))
        lengths = np.diff(offsets)
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            is_done = best_merges >> 32 == _NO_MERGE
            drop_mask = np.repeat(is_done, lengths)
            yield active[is_done], to_list_array(
                ids[drop_mask].astype(np.int32), lengths_to_offsets(lengths[is_done])
            )

            merge_positions = best_merges[~is_done] & 0xFFFFFFFF
            ids[merge_positions], drop_mask[merge_positions + 1] = (
                ranks[merge_positions],
                True,
            )
            ids, ranks = ids[~drop_mask], ranks[~drop_mask]
            active = active[~is_done]
            lengths = lengths[~is_done] - 1
            merge_positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][~is_done]
            changed = np.concatenate([merge_positions - 1, merge_positions])
            ranks[changed] = self._pair_ranks(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge using a heap of (rank, start, middle, end) over a linked list of token starts."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := next_start[start]) < size:
                if (
                    rank := self.ranks.get(piece[start : next_start[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, next_start[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, -1, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self.ranks[piece[start:end]]
            for start, end in enumerate(next_start[:size])
            if end >= 0
        ]

    def _merged(self, pieces: pa.BinaryArray) -> pa.ListArray:
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        long_indices = np.flatnonzero(is_long)
        short_indices = np.flatnonzero(~is_long)
        order = [long_indices]
        ids = [
            pa.array(
                map(self._merge_long, pieces.take(long_indices).to_pylist()),
                self._encodings.type,
            )
        ]
        for finished, encodings in self._merge_short(pieces.take(short_indices)):
            order.append(short_indices[finished])
            ids.append(encodings)
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(order)))

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return each piece's token ids, merging only cache misses and updating the cache."""
        num_cached = len(self._pieces)
        num_pinned = len(self.ranks)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        unique_pieces = dict_array.dictionary
        piece_indices = dict_array.indices[num_cached:].to_numpy()
        encodings = pa.concat_arrays(
            [self._encodings, self._merged(unique_pieces[num_cached:])]
        )

        is_stale = np.ones(len(unique_pieces), bool)
        is_stale[:num_pinned] = is_stale[piece_indices] = False
        by_recency = np.argsort(is_stale, kind="stable")
        is_short = pc.binary_length(unique_pieces).to_numpy() <= SHORT_PIECE_BYTES
        retained = by_recency[is_short[by_recency] | (by_recency < num_pinned)][
            : num_pinned + CACHED_PIECES
        ]
        self._pieces, self._encodings = unique_pieces.take(retained), encodings.take(
            retained
        )
        return encodings.take(piece_indices)

    def encode(self, texts: pa.StringArray) -> pa.StructArray:
        """Encode valid UTF-8 texts as `token_ids`, with starting byte offsets in `token_offsets`."""
        data, offsets = to_byte_buffer(texts)
        encodings = self._ids_of(
            from_byte_buffer(data, boundaries := piece_offsets(data, offsets))
        )
        ids = encodings.flatten().to_numpy()
        row_offsets = _list_offsets(encodings)[np.searchsorted(boundaries, offsets)]
        starts = lengths_to_offsets(np.diff(to_byte_buffer(self._tokens)[1])[ids])[:-1]
        starts -= np.repeat(offsets[:-1], np.diff(row_offsets))
        return to_struct_array(
            token_ids=to_list_array(ids, row_offsets),
            token_offsets=to_list_array(starts.astype(np.int32), row_offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError(
                "cannot decode an id that is null or not in the vocabulary"
            )
        data, offsets = to_byte_buffer(tokens)
        return from_byte_buffer(data, offsets[_list_offsets(ids)])


def _list_offsets(values: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())


def encode(docs_df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Tokenize each full `text`, adding `token_ids` and `token_offsets` (starting byte offsets).

    Null and empty texts produce no tokens, invalid UTF-8 is read as U+FFFD, and special token
    strings are treated as ordinary text. All rows are kept, including duplicates. Existing columns
    with the output names are replaced.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_texts(texts: pa.StringArray) -> pa.StructArray:
        return broadcast_vocab.value.encode(texts)

    encode_udf = make_sliced_udf(
        encode_texts, "token_ids array<int>, token_offsets array<int>"
    )
    return with_struct_fields(docs_df, encode_udf(F.make_valid_utf8("text")))


def decode(tokens_df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, replacing it if it exists.

    The output is binary because a slice of ids may end mid-character. A null list decodes to empty
    bytes. An out-of-vocabulary id raises an error, since it indicates the wrong vocabulary.
    """
    broadcast_vocab = tokens_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_ids(ids: pa.ListArray) -> pa.BinaryArray:
        return broadcast_vocab.value.decode(ids)

    return tokens_df.withColumn(
        "decoded", make_sliced_udf(decode_ids, "binary")("token_ids")
    )


def round_trip(docs_df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two.

    Adds `token_ids`, `decoded`, and `packed_ids`: the ids as little-endian unsigned 32-bit
    integers, the layout that data loaders memory-map.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        ids = broadcast_vocab.value.encode(texts).field("token_ids")
        packed = from_byte_buffer(
            ids.flatten().to_numpy().astype("<u4"), 4 * _list_offsets(ids)
        )
        return to_struct_array(
            token_ids=ids, packed_ids=packed, decoded=broadcast_vocab.value.decode(ids)
        )

    return_type = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs_df,
        make_sliced_udf(encode_and_decode, return_type)(F.make_valid_utf8("text")),
    )


def token_ids_in_byte_range(start: Column, end: Column) -> Column:
    """Return the token ids covering bytes [`start`, `end`) of an encoded row, for decoding."""
    first = F.greatest(
        F.size(F.filter("token_offsets", lambda offset: offset <= start)), F.lit(1)
    )
    last = F.size(F.filter("token_offsets", lambda offset: offset < end))
    return F.slice("token_ids", first, F.greatest(last - first + 1, F.lit(0)))
