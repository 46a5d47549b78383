"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

Shuffling every 50-word window would shuffle 50 times the corpus size. Instead, each window is keyed
by its *minimiser*, the smallest hash among its short word n-grams (Li et al., 2013). Equal windows
have equal minimisers, and adjacent windows usually do too. A *run* of consecutive windows with the
same minimiser is shuffled as one string to that minimiser's bucket, where sorting finds the exact
duplicates. Equality is never decided by hash alone.

Minimisers are counted in a first pass. A run whose minimiser occurs in no other document cannot
match and is not shuffled. A passage found in a third of all documents would heavily skew its
minimisers' buckets, so the runs of such *hot keys* (the `crowded` column) are deduplicated map-side
first, and the remaining windows are bucketed individually by their own hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Words,
    from_byte_buffer,
    interval_mask,
    hash_pairs,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    reduce_windows,
    concat_ranges,
    to_byte_buffer,
    to_struct_array,
    segment_sums,
)
from footfall.llm.batches import map_batches, map_groups, make_sliced_udf, slice_by_size
from footfall.llm.frames import with_struct_fields, with_doc_aggregate
from footfall.operators.joins import lookup
from footfall.sources.scratch import materialize, materialized

MINIMISER_WORDS = 6
BUCKET_WORDS = 1 << 20

# A minimiser that occurs in at least this many documents is a hot key.
HOT_KEY_DOCS = 1000

# Bytes of runs that a task buffers before shuffling and before deduplicating them, respectively.
SEND_BYTES, SETTLE_BYTES = 16 << 20, 8 << 20

_NUMERIC_COLUMNS = ("minimiser", "doc_id", "start", "words")
_CODEC = "zstd"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowRuns:
    """Builds and deduplicates runs of sliding windows of `width` words.

    A batch of runs has the columns `minimiser`, `doc_id`, `start` (word offset), `words` (word
    count) and `text`. An empty `text` marks a run that is already known to be a duplicate.
    """

    width: int

    def locate(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the minimiser, first word index and word count of each run."""
        ngram_size = min(MINIMISER_WORDS, self.width)
        starts = words.window_starts(self.width)
        hashes = reduce_windows(hash_strings(words.flat), ngram_size, hash_pairs).view(
            np.int64
        )
        minimisers = reduce_windows(hashes, self.width - ngram_size + 1, np.minimum)[
            starts
        ]
        is_run_start = (np.diff(minimisers, prepend=0) != 0) | np.isin(
            starts, words.offsets
        )
        run_starts = np.flatnonzero(is_run_start)
        lengths = np.diff(run_starts, append=len(starts)) + self.width - 1
        return minimisers[run_starts], starts[run_starts], lengths

    def cut(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the runs of the documents' `shared` minimisers and flag hot keys as `crowded`."""
        words = Words.of(docs["text"])
        shared_keys, is_hot_key = map(np.asarray, docs["shared"].flatten().flatten())
        all_runs = np.stack(self.locate(words))
        minimisers, starts, lengths = all_runs[:, np.isin(all_runs[0], shared_keys)]
        doc_idx = words.owners[starts]
        texts = words.joined(starts, lengths)
        numeric_cols = (
            minimisers,
            docs["doc_id"].take(doc_idx),
            starts - words.offsets[doc_idx],
            lengths,
        )
        is_hot_run = np.isin(minimisers, shared_keys[is_hot_key])
        return pa.record_batch(
            [*numeric_cols, texts, is_hot_run], [*_NUMERIC_COLUMNS, "text", "crowded"]
        )

    def singly(self, runs: pa.RecordBatch, skip_mask: np.ndarray) -> pa.RecordBatch:
        """Explode into single-window runs keyed by their own hash, except those in `skip_mask`."""
        words = Words.of(runs["text"])
        starts = words.window_starts(self.width)[~skip_mask]
        run_idx = words.owners[starts]
        lengths = np.full(len(starts), self.width)
        texts = words.joined(starts, lengths)
        positions = runs["start"].to_numpy()[run_idx] + starts - words.offsets[run_idx]
        numeric_cols = (
            hash_strings(texts).view(np.int64),
            runs["doc_id"].take(run_idx),
            positions,
            lengths,
        )
        return pa.record_batch([*numeric_cols, texts], runs.schema.names)

    def counts(self, runs: pa.RecordBatch) -> np.ndarray:
        """Return the number of windows in each run."""
        return runs["words"].to_numpy() - self.width + 1

    def repeated(self, runs: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the windows that also occur in a run with a lower `doc_id`."""
        counts = self.counts(runs)
        minimisers = runs["minimiser"].to_numpy()
        offsets = lengths_to_offsets(counts)
        is_duplicate = np.zeros(counts.sum(), bool)
        # Only runs with the same minimiser can match, so sort a few minimiser groups at a time.
        candidates = np.flatnonzero(pd.Index(minimisers).duplicated(keep=False))
        chunk_ids = (minimisers[candidates] >> 32) % (
            counts[candidates].sum() // 50_000 + 1
        )
        for chunk_id in np.unique(chunk_ids):
            rows = candidates[chunk_ids == chunk_id]
            encoded = runs["text"].take(rows).dictionary_encode()
            words = Words.of(encoded.dictionary)
            first_windows = lengths_to_offsets(words.counts - self.width + 1)[
                encoded.indices.to_numpy()
            ]
            ranks = words.window_ranks(self.width)[
                concat_ranges(first_windows, counts[rows])
            ]
            doc_ids = np.repeat(runs["doc_id"].to_numpy()[rows], counts[rows])
            min_doc_ids = np.full(len(words.flat), doc_ids.max())
            np.minimum.at(min_doc_ids, ranks, doc_ids)
            is_duplicate[concat_ranges(offsets[rows], counts[rows])] = (
                doc_ids > min_doc_ids[ranks]
            )
        return is_duplicate

    def verdicts(
        self, runs: pa.RecordBatch, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Return each span of duplicate windows as a run with empty text.

        Spans are keyed by a hash of the `doc_id` and run start to spread them across buckets.
        """
        counts = self.counts(runs)
        run_idx, starts, ends = _find_marked_spans(
            is_duplicate, lengths_to_offsets(counts)
        )
        doc_ids, run_starts = (
            runs[name].to_numpy()[run_idx] for name in ("doc_id", "start")
        )
        shuffle_keys = hash_pairs(
            doc_ids.view(np.uint64), run_starts.view(np.uint64)
        ).view(np.int64)
        numeric_cols = (
            shuffle_keys,
            doc_ids,
            run_starts + starts,
            ends - starts + self.width - 1,
        )
        return pa.record_batch(
            [*numeric_cols, pa.repeat("", len(doc_ids))], runs.schema.names
        )

    def settle(self, runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the duplicate spans, and the runs with a window not yet known to be a duplicate."""
        is_duplicate = self.repeated(runs)
        counts = self.counts(runs)
        is_pending = segment_sums(is_duplicate, lengths_to_offsets(counts)) < counts
        return self.verdicts(runs, is_duplicate), runs.filter(is_pending)

    def thin_out(self, runs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Deduplicate hot-key runs map-side; yield duplicate spans, then the remaining windows."""
        is_duplicate = self.repeated(runs)
        offsets = lengths_to_offsets(self.counts(runs))
        yield self.verdicts(runs, is_duplicate)
        for chunk in slice_by_size(runs["text"], SETTLE_BYTES // 4 // self.width + 1):
            yield self.singly(
                runs[chunk], is_duplicate[offsets[chunk.start] : offsets[chunk.stop]]
            )


def _find_marked_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the segment index and segment-relative start and end of each span of true values."""
    is_boundary = np.diff(mask, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(mask & is_boundary[:-1])
    ends = np.flatnonzero(mask & is_boundary[1:]) + 1
    segment_idx = np.searchsorted(offsets, starts, side="right") - 1
    return segment_idx, starts - offsets[segment_idx], ends - offsets[segment_idx]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            batch = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_runs(runs: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Serialize runs into one compressed row per bucket: numeric columns, text lengths, texts."""
    run_buckets = runs["minimiser"].to_numpy() % num_buckets
    order = np.argsort(run_buckets, kind="stable")
    bucket_ids, counts = np.unique(run_buckets, return_counts=True)
    header = np.stack(
        [*runs.select(_NUMERIC_COLUMNS).columns, pc.binary_length(runs["text"])]
    )
    sizes, packed = [], []
    for rows in np.split(order, np.cumsum(counts))[:-1]:
        payload = (
            header[:, rows].tobytes()
            + to_byte_buffer(runs["text"].take(rows))[0].tobytes()
        )
        sizes.append(len(payload))
        packed.append(pa.compress(payload, _CODEC, asbytes=True))
    columns = (
        bucket_ids,
        counts,
        pa.array(sizes, pa.int64()),
        pa.array(packed, pa.binary()),
    )
    return pa.record_batch(list(columns), ["bucket", "runs", "size", "packed"])


def _unpack_runs(packed_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in packed_batches:
        for row in batch.to_pylist():
            payload = pa.decompress(row["packed"], row["size"], _CODEC)
            shape = len(_NUMERIC_COLUMNS) + 1, row["runs"]
            *numeric_cols, lengths = header = np.ndarray(shape, np.int64, payload)
            texts = from_byte_buffer(
                payload[header.nbytes :], lengths_to_offsets(lengths)
            ).view(pa.string())
            yield pa.record_batch([*numeric_cols, texts], [*_NUMERIC_COLUMNS, "text"])


def _shared_minimisers(docs: DataFrame, windows: _WindowRuns) -> DataFrame:
    """Return `doc_id`, `minimiser` and document `count` for minimisers in multiple documents."""

    def list_minimisers(texts: pa.StringArray) -> pa.ListArray:
        words = Words.of(texts)
        minimisers, starts, _ = windows.locate(words)
        pairs = pd.DataFrame(
            {"owner": words.owners[starts], "value": minimisers}
        ).drop_duplicates()
        counts = np.bincount(pairs["owner"], minlength=len(texts))
        return to_list_array(pairs["value"].to_numpy(), lengths_to_offsets(counts))

    minimiser = F.explode(make_sliced_udf(list_minimisers, "array<long>")("text"))
    with materialized(
        docs.select("doc_id", minimiser.alias("minimiser"))
    ) as minimisers_df:
        counts_df = minimisers_df.groupBy("minimiser").count().where(F.col("count") > 1)
        return materialize(lookup(minimisers_df, counts_df, ["minimiser"]))


def find_duplicate_spans(
    docs: DataFrame, width: int = 50, hot_key_docs: int = HOT_KEY_DOCS
) -> DataFrame:
    """Find word spans (`doc_id`, `start`, `end`) whose windows also occur under a lower `doc_id`.

    Spans may overlap.
    """
    docs = docs.select("doc_id", "text")
    windows = _WindowRuns(width)
    shared_df = _shared_minimisers(docs, windows)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil(shared_df.count() * 1.5 * width / BUCKET_WORDS), 4 * num_partitions
    )
    entry = F.struct("minimiser", (F.col("count") >= hot_key_docs).alias("crowded"))
    joined_df, shared_col = with_doc_aggregate(docs, shared_df, F.collect_set(entry))
    # Filtering here would prevent Spark from reusing this shuffle of the texts when removing spans.
    text = F.when(F.isnotnull(shared_col), F.col("text")).alias("text")
    candidates_df = joined_df.select(
        F.col("doc_id").cast("long"), text, F.col(shared_col).alias("shared")
    )

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_batches = (
            windows.cut(batch[chunk])
            for batch in batches
            for chunk in slice_by_size(batch["text"])
        )
        for runs in _coalesce_batches(run_batches, SETTLE_BYTES):
            is_hot_run = runs["crowded"]
            runs = runs.drop_columns("crowded")
            yield runs.filter(pc.invert(is_hot_run))
            yield from windows.thin_out(runs.filter(is_hot_run))

    def pack_for_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_runs(runs, num_buckets)
            for runs in _coalesce_batches(generate_runs(batches), SEND_BYTES)
        )

    def find_bucket_duplicates(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for runs in _coalesce_batches(_unpack_runs(packed_batches), SETTLE_BYTES):
            is_duplicate = pc.equal(runs["text"], "")
            new_runs = runs.filter(pc.invert(is_duplicate))
            duplicates, *pending = windows.settle(
                pa.concat_batches([*pending, new_runs])
            )
            yield pa.concat_batches([runs.filter(is_duplicate), duplicates]).select(
                _NUMERIC_COLUMNS[1:]
            )

    packed_df = map_batches(
        candidates_df,
        pack_for_shuffle,
        "bucket long, runs long, size long, packed binary",
    )
    spans = map_groups(
        packed_df,
        "bucket",
        find_bucket_duplicates,
        "doc_id long, start long, words long",
    )
    return spans.select(
        "doc_id", "start", (F.col("start") + F.col("words")).alias("end")
    )


def _cut_spans(texts: pa.StringArray, spans: pa.ListArray) -> pa.StructArray:
    """Remove the words covered by `spans`, along with their trailing whitespace."""
    data, offsets = to_byte_buffer(texts)
    word_rows, word_starts, _ = _find_marked_spans(
        (data != 0x20) & (data - np.uint8(9) > 4), offsets
    )
    word_offsets = lengths_to_offsets(np.bincount(word_rows, minlength=len(texts)))
    span_rows = spans.value_parent_indices().to_numpy()
    # A span may come from a longer text with the same id, so clip it to avoid reaching the next text.
    bounds = (
        word_offsets[span_rows] + bound.to_numpy()
        for bound in spans.flatten().flatten()
    )
    is_removed = interval_mask(
        len(word_starts),
        *(np.minimum(bound, word_offsets[span_rows + 1]) for bound in bounds),
    )

    text_idx, starts, ends = _find_marked_spans(is_removed, word_offsets)
    byte_starts = np.append(word_starts + offsets[word_rows], len(data))
    byte_spans = [
        np.minimum(byte_starts[word_offsets[text_idx] + word], offsets[text_idx + 1])
        for word in (starts, ends)
    ]
    boundaries = np.concatenate([[0], np.column_stack(byte_spans).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(
        text_idx, byte_spans[1] - byte_spans[0], len(texts)
    ).astype(np.int64)
    deduped_texts = from_byte_buffer(
        data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
    ).view(pa.string())
    span_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    return to_struct_array(
        text=pc.if_else(texts.is_null(), None, deduped_texts),
        n_words=np.diff(word_offsets),
        n_removed=segment_sums(is_removed, word_offsets),
        removed=to_list_array(to_struct_array(start=starts, end=ends), span_offsets),
    )


def dedupe_substrings(
    docs: DataFrame, width: int = 50, hot_key_docs: int = HOT_KEY_DOCS
) -> DataFrame:
    """Remove from each `text` every `width`-word window that also occurs under a lower `doc_id`.

    Words are delimited by ASCII whitespace and compared without normalization. Duplicates are
    detected on the original input, and repeats within a single document are kept. The remaining
    text preserves its spacing. Adds `n_words`, `n_removed` and the `removed` word spans,
    overwriting any columns with those names.

    Every row is returned. Null texts, short texts and rows with a null id are left unchanged. Rows
    that share an id are treated as one document and have the same word positions removed, up to the
    length of each text.
    """
    spans = find_duplicate_spans(docs, width, hot_key_docs)
    joined_df, spans_col = with_doc_aggregate(
        docs, spans, F.collect_set(F.struct("start", "end"))
    )
    return with_struct_fields(
        joined_df, make_sliced_udf(_cut_spans, _DEDUP_RESULT_SCHEMA)("text", spans_col)
    ).drop(spans_col)
