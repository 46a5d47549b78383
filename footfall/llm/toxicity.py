"""A bag-of-subwords toxicity classifier in the style of fastText (Joulin et al., 2017).

Each word is split into subwords (its character n-grams plus the word itself), which are hashed into
an embedding table. A text is represented by the mean of its subword embeddings, and a linear
softmax layer maps that to a toxicity probability. A misspelt insult shares most n-grams with the
known spelling and so gets a similar score, while the whole-word feature distinguishes an insult
from harmless words that contain the same n-grams.

The model is fitted on a bounded sample. Scoring is a map over whole texts, with no shuffle.
"""

from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Words,
    decode_code_points,
    hash_pairs,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    to_struct_array,
    segment_sums,
)
from footfall.llm.batches import SLICE_BYTES, make_sliced_udf
from footfall.llm.fitting import optimize_adam, softmax
from footfall.llm.frames import labelled_sample
from footfall.session import preferring
from footfall.sources.scratch import materialized

BUCKET_BITS = 22
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
EMBEDDING_DIM = 8
TRAINING_STEPS = 200

# An n-gram's embedding stays zero unless its chi-square against the label reaches this threshold.
# Otherwise, rare n-grams overfit the sample and outweigh the few words that make a long text toxic.
MIN_CHI_SQUARE = 16

# Every character starts several n-grams, so a slice takes about 90 times its size in memory.
_SMALL_SLICE_BYTES = SLICE_BYTES // 4

# A bag has thousands of entries, so Spark's default batch of 4096 rows would take hundreds of MB.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "64"}

_PUNCTUATION = ".,;:!?\"'()[]{}#*$%&|<>"


def _tokenize(texts: pa.StringArray) -> tuple[Words, pa.DictionaryArray]:
    words = Words.of(pc.utf8_lower(texts))
    return words, pc.ascii_trim(words.flat, _PUNCTUATION).dictionary_encode()


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _subword_buckets(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and the n-grams of `<word>`. Return the buckets and the count per word."""
    padded = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.utf8_length(padded).to_numpy()
    remaining_chars = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
    hashes = code_points = decode_code_points(to_byte_buffer(padded)[0]).astype(
        np.uint64
    )
    buckets = []
    for size in range(2, LONGEST_GRAM + 1):
        hashes = hash_pairs(hashes, np.roll(code_points, 1 - size))
        if size >= SHORTEST_GRAM:
            buckets.append(_hash_to_bucket(hashes))
    sizes = np.arange(SHORTEST_GRAM, LONGEST_GRAM + 1)
    counts = np.maximum(lengths[:, None] - sizes + 1, 0).sum(axis=1)
    ngram_buckets = np.stack(buckets, axis=1)[remaining_chars[:, None] >= sizes]
    return (
        np.insert(
            ngram_buckets,
            lengths_to_offsets(counts)[:-1],
            _hash_to_bucket(hash_strings(words)),
        ),
        counts + 1,
    )


def _bags(texts: pa.StringArray) -> pa.ListArray:
    """Return each text's distinct buckets, with the fraction of its subwords in each."""
    words, encoded = _tokenize(texts)
    buckets, counts = _subword_buckets(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    doc_indices = np.repeat(words.owners, counts[word_ids])
    keys = (
        doc_indices << BUCKET_BITS
        | buckets[concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])]
    )
    keys, key_counts = np.unique(keys, return_counts=True)
    doc_indices, buckets = np.divmod(keys, 1 << BUCKET_BITS)
    term_freqs = key_counts / segment_sums(counts[word_ids], words.offsets)[doc_indices]
    entries = to_struct_array(
        bucket=buckets.astype(np.int32), share=term_freqs.astype(np.float32)
    )
    return to_list_array(
        entries, lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Softmax parameters and `embeddings` for the sorted `buckets`. Other embeddings are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _rows(self) -> np.ndarray:
        """Lookup array from bucket to embedding row, with -1 for buckets without an embedding."""
        rows = np.full(1 << BUCKET_BITS, -1, np.int32)
        rows[self.buckets] = np.arange(len(self.buckets))
        return rows

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic.

        Averaging and the linear layer commute, so each distinct word is projected only once.
        """
        words, encoded = _tokenize(texts)
        buckets, counts = _subword_buckets(encoded.dictionary)
        projected = np.vstack([self.embeddings @ self.weights, np.zeros(2)])
        word_logits = segment_sums(
            projected.take(self._rows[buckets], axis=0), lengths_to_offsets(counts)
        )
        word_ids = encoded.indices.to_numpy()
        logit_sums = segment_sums(word_logits.take(word_ids, axis=0), words.offsets)
        subword_counts = np.maximum(segment_sums(counts[word_ids], words.offsets), 1)
        return softmax(logit_sums / subword_counts[:, None] + self.bias)[:, 1]

    def save(self, path: str) -> None:
        """Write the model to a local `.npz` file."""
        np.savez(path, **asdict(self))

    @classmethod
    def load(cls, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        with np.load(path) as arrays:
            return cls(**arrays)


def _select_predictive_buckets(
    bags: DataFrame, num_clean: int, num_toxic: int
) -> DataFrame:
    """Select buckets by chi-square test, with the `log_ratio` of their toxic and clean rates."""
    total = num_clean + num_toxic
    toxic_rate = num_toxic / (num_clean + num_toxic)
    doc_freq = F.count("*")
    toxic_freq = F.sum("label")
    variance = doc_freq * (1 - doc_freq / total) * toxic_rate * (1 - toxic_rate)
    return (
        bags.select("label", F.explode("bag.bucket").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.try_divide((toxic_freq - doc_freq * toxic_rate) ** 2, variance).alias(
                "chi_square"
            ),
            F.log(
                (toxic_freq / toxic_rate + 4)
                / ((doc_freq - toxic_freq) / (1 - toxic_rate) + 4)
            ).alias("log_ratio"),
            doc_freq.alias("texts"),
        )
        .filter((F.col("chi_square") >= MIN_CHI_SQUARE) & (F.col("texts") >= 3))
        .select("bucket", "log_ratio")
    )


def _restrict_to_buckets(bags: DataFrame, buckets: np.ndarray) -> pa.Table:
    """Collect the sample in `doc_id` order, with bags filtered to `buckets`, indexed by `row`."""

    def filter_bag(bag: pa.ListArray) -> pa.ListArray:
        bag_buckets, term_freqs = (
            field.to_numpy() for field in bag.flatten().flatten()
        )
        is_selected = np.isin(bag_buckets, buckets)
        rows = np.searchsorted(buckets, bag_buckets[is_selected]).astype(np.int32)
        sizes = segment_sums(
            is_selected, lengths_to_offsets(bag.value_lengths().to_numpy())
        )
        return to_list_array(
            to_struct_array(row=rows, share=term_freqs[is_selected]),
            lengths_to_offsets(sizes),
        )

    filter_udf = make_sliced_udf(filter_bag, "array<struct<row: int, share: float>>")
    return bags.withColumn("bag", filter_udf("bag")).toArrow().sort_by("doc_id")


def _fit_model(
    sample: pa.Table, buckets: np.ndarray, log_ratios: np.ndarray
) -> ToxicityModel:
    """Fit the embeddings and softmax layer jointly by gradient descent on cross-entropy loss."""
    bags = sample["bag"].combine_chunks()
    targets = np.eye(2)[sample["label"].to_numpy()]
    rows, term_freqs = (field.to_numpy() for field in bags.flatten().flatten())
    rows, doc_indices = rows.astype(np.intp), bags.value_parent_indices().to_numpy()
    embeddings = np.zeros((len(buckets), EMBEDDING_DIM))
    bias = np.zeros(2)
    weights = np.random.default_rng(0).normal(0, 0.3, (EMBEDDING_DIM, 2))
    # With two classes, only the logit difference needs to be computed over the sparse bags.
    contrast = np.array([-1.0, 1.0])

    def compute_gradients() -> list[np.ndarray]:
        margins = np.bincount(
            doc_indices, term_freqs * (embeddings @ weights @ contrast)[rows], len(bags)
        )
        errors = (softmax(np.outer(margins, contrast / 2) + bias) - targets) / len(bags)
        bucket_grads = np.outer(
            np.bincount(rows, term_freqs * errors[:, 1][doc_indices], len(buckets)),
            contrast,
        )
        return [
            bucket_grads @ weights.T,
            embeddings.T @ bucket_grads,
            errors.sum(axis=0),
        ]

    # Each n-gram is a small fraction of a text, so the embeddings need high learning rates.
    # The most class-specific n-grams get the highest.
    learning_rates = 3 * log_ratios[:, None] ** 2 / np.max(log_ratios**2, initial=1)
    optimize_adam(
        [embeddings, weights, bias],
        compute_gradients,
        [learning_rates, 0.05, 0.1],
        TRAINING_STEPS,
    )
    return ToxicityModel(buckets, embeddings, weights, bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    max_text_bytes: int = 8192,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The sample has at most `max_per_class` texts per label, none longer than `max_text_bytes`.
    If either class is missing, the model predicts a constant score: the fraction of toxic texts,
    smoothed with pseudocounts of one toxic and two clean texts.
    """
    sample = labelled_sample(docs, labels, "toxic", max_per_class, max_text_bytes)
    bag_udf = make_sliced_udf(
        _bags, "array<struct<bucket: int, share: float>>", _SMALL_SLICE_BYTES
    )
    features = sample.select(
        "doc_id", "label", bag_udf(F.make_valid_utf8("text")).alias("bag")
    )
    with materialized(features) as bags, preferring(
        docs.sparkSession, _SMALL_READ_BATCH_CONF
    ):
        num_clean, num_toxic = bags.agg(
            *(F.count_if(F.col("label") == value) for value in (0, 1))
        ).first()
        if not num_clean or not num_toxic:
            empty_params = (
                np.zeros(0, np.int32),
                np.zeros((0, EMBEDDING_DIM)),
                np.zeros((EMBEDDING_DIM, 2)),
            )
            return ToxicityModel(
                *empty_params, bias=np.log([num_clean + 2, num_toxic + 1])
            )
        predictive_buckets = (
            _select_predictive_buckets(bags, num_clean, num_toxic)
            .toArrow()
            .sort_by("bucket")
        )
        buckets, log_ratios = (
            column.to_numpy() for column in predictive_buckets.columns
        )
        return _fit_model(_restrict_to_buckets(bags, buckets), buckets, log_ratios)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that the text as a whole is toxic.

    Null and empty texts have no subwords, so their score depends only on the bias.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def score_toxicity(texts: pa.StringArray) -> pa.DoubleArray:
        return pa.array(broadcast_model.value.probabilities(texts))

    return make_sliced_udf(score_toxicity, "double", _SMALL_SLICE_BYTES)(
        F.make_valid_utf8(text)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving all columns and duplicates."""
    return docs.filter(toxicity_score("text", model) < threshold)
