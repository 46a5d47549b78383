"""Language model scoring of texts, using a subword lattice and a word-count baseline.

Each text is lowercased (A-Z) and tokenised into words plus one end token. The subword model is a
unigram model over an existing vocabulary (Kudo, 2018). A word's probability is the sum over all of
its segmentations into pieces, rather than that of the best one. Pieces never cross word
boundaries, so a pass over the corpus evaluates the lattice only once per distinct word.

Probabilities are learned from the training texts. Each word seen in training gets an extra
whole-word arc in its lattice, weighted by its discounted count (Ney et al., 1994). The discounted
probability mass goes to the subword paths. These have to model unseen words, so expectation
maximisation (EM) fits them to the distinct training words, each counted once.

The word table grows with the corpus and stays distributed. A bounded number of the most frequent
words, which are the hot keys and account for most tokens, is broadcast. The rest are joined.
"""

import copy
import math
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    to_struct_array,
    segment_sums,
)
from footfall.llm.batches import (
    SLICE_BYTES,
    map_batches,
    make_sliced_udf,
    slice_by_size,
)
from footfall.llm.frames import filter_most_frequent
from footfall.sources.scratch import materialize

BROADCAST_WORDS = 1 << 19
BROADCAST_WORD_BYTES = 64

EM_STEPS = 3

# Weight of the prior model in piece occurrences, so that no piece gets zero probability.
PRIOR_PSEUDOCOUNT = 100

# Word counts and lookups use little memory per byte and benefit from larger slices.
_LARGE_SLICE_BYTES = 8 * SLICE_BYTES

# Use smaller slices for lattices, which have several arcs per input byte.
_LATTICE_SLICE_BYTES = SLICE_BYTES // 8


class _Arcs(NamedTuple):
    """Lattices for a batch of words. Nodes are byte boundaries, numbered consecutively."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def mirrored(self) -> "_Arcs":
        """Return the lattices with node numbering and arc direction reversed."""
        last_node = int(self.offsets[-1]) - 1
        offsets = last_node + 1 - self.offsets[::-1]
        return _Arcs(
            offsets, last_node - self.ends, last_node - self.starts, self.pieces
        )

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Return each node's natural-log probability over all paths from the start of its word."""
        depths = concat_ranges(0, np.diff(self.offsets))
        log_alpha = np.where(depths == 0, 0.0, -np.inf)
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[self.starts]
        order = np.argsort(depths, kind="stable")
        starts = self.starts[order]
        ends = self.ends[order]
        weights = scores[self.pieces[order]]
        # Arcs starting at the same depth never share an end node, so they can be applied together.
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths))):
            path_scores = log_alpha[starts[low:high]] + weights[low:high]
            log_alpha[ends[low:high]] = np.logaddexp(
                log_alpha[ends[low:high]], path_scores
            )
        return log_alpha


class SubwordLattice:
    """A unigram model over byte-level subword pieces, where a space marks the start of a word."""

    def __init__(
        self, scores: Mapping[str, float], end_probability: float = 1e-3
    ) -> None:
        """Normalise natural-log `scores`. Single bytes without a score get the minimum score."""
        pieces = {bytes([byte]): min(scores.values()) for byte in range(256)}
        pieces |= {
            piece.encode(): score
            for piece, score in scores.items()
            if " " not in piece[1:]
        }
        self.end_score = math.log10(end_probability)
        self._spellings = list(pieces)
        self._scores = self._normalised(np.array(list(pieces.values()), float))
        # Build a trie whose first nodes are the pieces. A transition key is 256 * node + next byte.
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(1, len(piece))
        )
        nodes = {prefix: node for node, prefix in enumerate(pieces | prefixes)}
        transitions = np.array(
            [256 * nodes.get(prefix[:-1], -1) + prefix[-1] for prefix in nodes]
        )
        self._steps = np.sort(transitions)
        self._targets = np.argsort(transitions)

    def _normalised(self, scores: np.ndarray) -> np.ndarray:
        return scores + math.log1p(-(10**self.end_score)) - np.logaddexp.reduce(scores)

    @property
    def pieces(self) -> dict[bytes, float]:
        """The natural-log probability of each piece."""
        return dict(zip(self._spellings, self._scores.tolist()))

    @classmethod
    def load(cls, path: str) -> "SubwordLattice":
        """Load pieces and scores from a local SentencePiece model.

        Unigram scores are log probabilities and are used as is. BPE scores are integers that only
        rank the pieces by frequency, so the ranks are converted to probabilities with Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank) for rank, piece in enumerate(ranked, start=1)
            }
        return cls(scores)

    def _arcs(self, words: pa.Array) -> _Arcs:
        data, byte_offsets = to_byte_buffer(words)
        text = np.insert(data, byte_offsets[:-1], ord(" "))
        sizes = np.diff(byte_offsets) + 1
        offsets = lengths_to_offsets(sizes + 1)
        starts = concat_ranges(offsets[:-1], sizes).astype(np.int32)
        remaining_bytes = np.repeat(offsets[1:] - 1, sizes) - starts
        positions = np.arange(len(text))
        nodes = np.full(len(text), -1)
        length = 0
        arc_chunks = [(starts[:0],) * 3]
        while len(positions):
            transitions = 256 * nodes + text[positions + length]
            idx = np.searchsorted(self._steps[:-1], transitions)
            matches = self._steps[idx] == transitions
            nodes = self._targets[idx]
            length = length + 1
            is_piece = matches & (nodes < len(self._scores))
            arc_starts = starts[positions[is_piece]]
            arc_chunks.append(
                (arc_starts, arc_starts + length, nodes[is_piece].astype(np.int32))
            )
            can_extend = matches & (remaining_bytes[positions] > length)
            positions = positions[can_extend]
            nodes = nodes[can_extend]
        return _Arcs(offsets, *map(np.concatenate, zip(*arc_chunks)))

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log10 probability over all segmentations (forward algorithm)."""
        arcs = self._arcs(words)
        return arcs.forward(self._scores)[arcs.offsets[1:] - 1] / math.log(10)

    def word_score(self, word: bytes) -> float:
        """Return the log10 probability of a single word. See `word_scores`."""
        return float(self.word_scores(pa.array([word], pa.binary()))[0])

    def expected_uses(self, words: pa.Array) -> np.ndarray:
        """Return the expected count of each piece in `words` (forward-backward algorithm)."""
        arcs = self._arcs(words)
        log_alpha = arcs.forward(self._scores)
        log_beta = arcs.mirrored().forward(self._scores)[::-1]
        log_beta -= np.repeat(log_alpha[arcs.offsets[1:] - 1], np.diff(arcs.offsets))
        posteriors = np.exp(
            log_alpha[arcs.starts] + self._scores[arcs.pieces] + log_beta[arcs.ends]
        )
        return np.bincount(arcs.pieces, posteriors, len(self._scores))

    def reweighted(self, piece_ids: np.ndarray, counts: np.ndarray) -> "SubwordLattice":
        """Return a copy re-estimated from positive piece `counts`, with this model as the prior."""
        weights = self._scores + math.log(PRIOR_PSEUDOCOUNT)
        weights[piece_ids] = np.logaddexp(weights[piece_ids], np.log(counts))
        updated = copy.copy(self)
        updated._scores = self._normalised(weights)
        return updated


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["text"], _LARGE_SLICE_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"][chunk]))
            encoded = words.flat.dictionary_encode()
            word_ids, n_types = encoded.indices.to_numpy(), len(encoded.dictionary)
            is_train = ~np.repeat(np.asarray(batch["held_out"][chunk]), words.counts)
            counts = (
                np.bincount(ids, minlength=n_types)
                for ids in (word_ids, word_ids[is_train])
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["word", "uses", "count"]
            )


def word_counts(texts: DataFrame) -> DataFrame:
    """Count each `word` in all texts (`uses`) and in those that are not `held_out` (`count`)."""
    schema = "word string, uses long, count long"
    return (
        map_batches(texts.select("text", "held_out"), _count_words, schema)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


def _expected_piece_counts(words: DataFrame, lattice: SubwordLattice) -> DataFrame:
    """Return the id of each `piece` that occurs in `words` and its expected count (`uses`)."""
    lattice_bc = words.sparkSession.sparkContext.broadcast(lattice)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1)
        for batch in batches:
            for chunk in slice_by_size(batch["word"], _LATTICE_SLICE_BYTES):
                counts = counts + lattice_bc.value.expected_uses(batch["word"][chunk])
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["piece", "uses"]
        )

    partial_counts = map_batches(
        words.select("word"), count_pieces, "piece long, uses double"
    )
    return partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses"))


def fit_lattice(
    words: DataFrame, prior: SubwordLattice, steps: int = EM_STEPS
) -> SubwordLattice:
    """Fit the piece probabilities of `prior` to the `word` column by expectation maximisation.

    Each step scans `words` once and collects at most one count per piece to the driver.
    """
    fitted = prior
    for _ in range(steps):
        totals = _expected_piece_counts(words, fitted).toArrow()
        fitted = prior.reweighted(totals["piece"].to_numpy(), totals["uses"].to_numpy())
    return fitted


class _WholeTokenModel(NamedTuple):
    """A discounted whole-token model trained on `total` tokens with vocabulary size `kinds`."""

    total: int
    kinds: int
    discount: float

    def added_to(
        self, subword_scores: np.ndarray | float, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return log10 token probabilities, interpolating subword scores and discounted counts."""
        log_backoff = math.log(self.discount * self.kinds + 1)
        with np.errstate(divide="ignore"):
            log_discounted = np.log(np.maximum(counts - self.discount, 0))
        log_combined = np.logaddexp(
            log_discounted, log_backoff + subword_scores * math.log(10)
        )
        return log_combined / math.log(10) - math.log10(self.total + 1)


def _with_scores(
    counts: DataFrame, lattice: SubwordLattice, token_model: _WholeTokenModel
) -> DataFrame:
    lattice_bc = counts.sparkSession.sparkContext.broadcast(lattice)

    def score_words(words: pa.StringArray, freqs: pa.Int64Array) -> pa.DoubleArray:
        return pa.array(
            token_model.added_to(lattice_bc.value.word_scores(words), freqs.to_numpy())
        )

    score_udf = make_sliced_udf(score_words, "double", _LATTICE_SLICE_BYTES)
    return counts.withColumn("score", score_udf("word", "count"))


def _score_frequent_words(words: DataFrame, limit: int) -> Column:
    """Return per-text sums over up to `limit` most frequent words, and the remaining `other_words`."""
    short_words = words.filter(F.octet_length("word") <= BROADCAST_WORD_BYTES)
    frequent = (
        filter_most_frequent(short_words, "uses", limit)
        .select("word", "count", "score")
        .toArrow()
    )
    frequent_bc = words.sparkSession.sparkContext.broadcast(frequent.combine_chunks())

    def sum_frequent_words(texts: pa.StringArray) -> pa.StructArray:
        table = frequent_bc.value
        tokens = Words.of(pc.ascii_lower(texts))
        idx = pc.index_in(tokens.flat, table["word"])
        n_matched = segment_sums(np.asarray(idx.is_valid()), tokens.offsets)
        matched_idx = idx.drop_null().to_numpy()
        offsets = lengths_to_offsets(n_matched)
        counts = table["count"].to_numpy()
        return to_struct_array(
            n_words=tokens.counts,
            n_known=segment_sums((counts > 0)[matched_idx], offsets),
            log_counts=segment_sums(np.log10(counts + 1)[matched_idx], offsets),
            score=segment_sums(table["score"].to_numpy()[matched_idx], offsets),
            other_words=to_list_array(
                tokens.flat.filter(idx.is_null()), tokens.offsets - offsets
            ),
        )

    schema = "n_words long, n_known long, log_counts double, score double, other_words array<string>"
    return make_sliced_udf(sum_frequent_words, schema, _LARGE_SLICE_BYTES)("text")


def score_documents(
    docs: DataFrame,
    lattice: SubwordLattice,
    held_out: Column,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Score each full `text`. Both models are trained on the rows where `held_out` is not true.

    `lattice` provides the subword vocabulary and the initial probabilities for fitting.

    Returns per row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (total training tokens), `base_score` (log10 probability from word counts with
    add-one smoothing) and `score` (log10 probability under the fitted lattice).

    A null or empty text is scored as just the end token. Duplicate rows are counted and scored
    separately, regardless of their ids. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", held_out.eqNullSafe(True).alias("held_out"))
    counts = materialize(word_counts(texts))
    train_vocab = counts.filter(F.col("count") > 0)
    n_train_docs = texts.filter(~F.col("held_out")).count()
    rare_counts = (F.count_if(F.col("count") == freq) for freq in (1, 2))
    n_words, n_types, n1, n2 = train_vocab.agg(
        F.sum("count"), F.count("*"), *rare_counts
    ).first()
    train_tokens = (n_words or 0) + n_train_docs
    vocab_size = n_types + (n_train_docs > 0)
    # The leave-one-out estimate of the discount, smoothed to lie strictly between 0 and 1.
    token_model = _WholeTokenModel(
        train_tokens, vocab_size, (n1 + 1) / (n1 + 2 * n2 + 2)
    )
    words = materialize(
        _with_scores(counts, fit_lattice(train_vocab, lattice), token_model)
    )

    frequent_sums = materialize(
        texts.withColumn("sums", _score_frequent_words(words, broadcast_words)).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "sums.*"
        )
    )
    other_sums = (
        frequent_sums.select("row", F.explode("other_words").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(
            F.count_if(F.col("count") > 0).alias("other_n_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("other_log_counts"),
            F.sum("score").alias("other_score"),
        )
    )

    def combine_sums(name: str, end_token_value: float) -> Column:
        return F.col(name) + F.coalesce(f"other_{name}", F.lit(0)) + end_token_value

    n_tokens = F.col("n_words") + 1
    base_score = combine_sums(
        "log_counts", math.log10(n_train_docs + 1)
    ) - n_tokens * math.log10(train_tokens + vocab_size + 1)
    return frequent_sums.join(other_sums, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        combine_sums("n_known", min(n_train_docs, 1)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        combine_sums(
            "score", float(token_model.added_to(lattice.end_score, n_train_docs))
        ).alias("score"),
    )
