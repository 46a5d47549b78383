"""Quality filtering with count-based rules and a conditional random field (CRF) for boilerplate.

The lines of a text form a linear chain and are labelled jointly by Viterbi decoding. A short line
between paragraphs is therefore labelled as content, while a plausible line surrounded by
boilerplate is not. A text is kept if it passes the count-based rules and its content share is high
enough. Evaluation is map-only and needs no shuffle.

Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are neither counted nor
labelled.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Words,
    interval_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    to_struct_array,
    segment_sums,
)
from footfall.llm.batches import make_sliced_udf
from footfall.llm.crf import ChainField
from footfall.llm.frames import labelled_sample, with_struct_fields

CONTENT, BOILERPLATE = 0, 1
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Training data is split into chains of at most this many lines to bound the steps per iteration.
_TRAINING_CHAIN_LENGTH = 48

# Byte classes counted per line; the last one is the UTF-8 continuation bytes.
_BYTE_CLASSES = (
    SYMBOLS,
    b"!?",
    b".,;:",
    range(48, 58),
    range(65, 91),
    range(0x80, 0xC0),
)
_NUM_FEATURES = 13

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    content_share double, boilerplate_lines array<int>
"""


def _is_duplicate_in_group(group_ids: np.ndarray, values: pa.Array) -> np.ndarray:
    """Return a mask of the values that already occurred earlier in the same group."""
    return pd.Index(
        group_ids << 32 | values.dictionary_encode().indices.to_numpy()
    ).duplicated()


class _LineBatch:
    """The flattened non-blank lines of a batch of texts, with their statistics."""

    def __init__(self, texts: pa.StringArray) -> None:
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        line_words = Words.of(lines.flatten())
        has_words = line_words.counts > 0
        line_counts = lines.value_lengths().to_numpy()
        self.words = Words(line_words.flat, line_words.counts[has_words])
        self.numbers = concat_ranges(0, line_counts)[has_words].astype(np.int32)
        self.per_text = segment_sums(has_words, lengths_to_offsets(line_counts))
        text_idx = np.repeat(np.arange(len(texts)), self.per_text)
        self.repeated = _is_duplicate_in_group(
            text_idx, lines.flatten().filter(has_words)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(values, lengths_to_offsets(self.per_text))

    @cached_property
    def byte_counts(self) -> np.ndarray:
        """Per-line counts of word bytes in each of `_BYTE_CLASSES`; the last column is the rest."""
        class_table = np.full(256, len(_BYTE_CLASSES), np.uint8)
        for class_id, byte_values in enumerate(_BYTE_CLASSES):
            class_table[list(byte_values)] = class_id
        data, offsets = to_byte_buffer(self.words.flat)
        shape = len(self.numbers), len(_BYTE_CLASSES) + 1
        row_offsets = np.repeat(
            np.arange(shape[0]) * shape[1], np.diff(offsets[self.words.offsets])
        )
        return np.bincount(
            row_offsets + class_table.take(data), minlength=np.prod(shape)
        ).reshape(shape)

    @cached_property
    def chars(self) -> np.ndarray:
        """The number of code points in each line's words."""
        return self.byte_counts.sum(axis=1) - self.byte_counts[:, -2]

    def features(self) -> np.ndarray:
        """Build the CRF feature matrix, one row per line. All features are language-independent."""
        words = self.words
        char_counts = np.maximum(self.chars, 1)
        word_lengths = pc.binary_length(words.flat).to_numpy()
        position = concat_ranges(0, self.per_text)
        return np.column_stack(
            [
                np.sqrt(self.byte_counts[:, :-2] / char_counts[:, None]),
                np.log(np.minimum(words.counts, 100)),
                np.log(np.minimum(char_counts / words.counts, 30)),
                segment_sums(word_lengths <= 3, words.offsets) / words.counts,
                segment_sums(
                    _is_duplicate_in_group(words.owners, words.flat), words.offsets
                )
                / words.counts,
                segment_sums(self._stutters(), words.offsets) / words.counts,
                self.repeated,
                position == 0,
                position == np.repeat(self.per_text, self.per_text) - 1,
            ]
        )

    def _stutters(self) -> np.ndarray:
        """Return a mask of the words that repeat the previous word on the same line."""
        flat_words = self.words.flat
        is_repeat = np.zeros(len(self.words.flat), bool)
        is_repeat[1:] = pc.equal(flat_words[1:], flat_words[:-1])
        is_repeat[self.words.offsets[:-1]] = False
        return is_repeat

    def repeat_words(self) -> np.ndarray:
        """Count the words in each text covered by n-grams that occur in it more than once."""
        words = Words(self.words.flat, self.total(self.words.counts))
        starts = words.window_starts(REPEAT_WINDOW)
        window_keys = pd.Index(
            words.owners[starts] << 32 | words.window_ranks(REPEAT_WINDOW)
        )
        starts = starts[window_keys.duplicated(keep=False)]
        return segment_sums(
            interval_mask(len(words.flat), starts, starts + REPEAT_WINDOW),
            words.offsets,
        )


def _line_features(texts: pa.StringArray) -> pa.ListArray:
    lines = _LineBatch(texts)
    flat_features = lines.features().astype(np.float32).ravel()
    return to_list_array(
        flat_features, _NUM_FEATURES * lengths_to_offsets(lines.per_text)
    )


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 1500,
    max_text_bytes: int = 8192,
) -> ChainField:
    """Fit the line-labelling CRF on the documents whose `quality` in `labels` is 0 or 1.

    Lines inherit their document's label: boilerplate for 0, content for 1. The sample contains at
    most `max_per_class` texts per label, none longer than `max_text_bytes`. Texts are concatenated
    in random order so that the CRF also sees transitions between content and boilerplate. If either
    label has no training lines, the model labels every line as content.
    """
    sample_df = labelled_sample(docs, labels, "quality", max_per_class, max_text_bytes)
    features = make_sliced_udf(_line_features, "array<float>")("text").alias("features")
    train_df = sample_df.select(
        F.xxhash64("doc_id", F.lit(1)).alias("draw"), "label", features
    )
    table = train_df.toArrow().sort_by("draw")
    line_counts = pc.list_value_length(table["features"]).to_numpy() // _NUM_FEATURES
    matrix = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .astype(float)
    )
    states = np.repeat(
        np.where(table["label"].to_numpy() == 1, CONTENT, BOILERPLATE), line_counts
    )
    return ChainField.fit(
        matrix, states, np.bincount(np.arange(len(states)) // _TRAINING_CHAIN_LENGTH)
    )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter."""

    least_words: int = 20
    most_repeat_percent: int = 30
    least_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, labeller: ChainField, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags, computed over each full `text`.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: lines that duplicate an earlier line.
    - `n_repeat_words`: words in 8-word windows that occur more than once in the text.
    - `boilerplate_lines`: zero-based line numbers of the boilerplate.
    - `content_share`: fraction of `word_chars` in the remaining lines.
    - `base_failed`: too few words, or too many repeated words.
    - `kept`: not `base_failed`, and `content_share` meets the threshold.

    A null text is treated as empty: all its metrics are 0 and it fails. Every row is evaluated
    independently and returned, including duplicates. Columns with the same names are overwritten.
    """

    def measure_quality(texts: pa.StringArray) -> pa.StructArray:
        lines = _LineBatch(texts)
        is_boilerplate = (
            labeller.decode(lines.features(), lines.per_text) == BOILERPLATE
        )
        char_counts = lines.total(lines.chars)
        return to_struct_array(
            n_words=lines.total(lines.words.counts),
            word_chars=char_counts,
            n_symbols=lines.total(lines.byte_counts[:, 0]),
            n_dup_lines=lines.total(lines.repeated),
            n_repeat_words=lines.repeat_words(),
            content_share=lines.total(lines.chars * ~is_boilerplate)
            / np.maximum(char_counts, 1),
            boilerplate_lines=to_list_array(
                lines.numbers[is_boilerplate],
                lengths_to_offsets(lines.total(is_boilerplate)),
            ),
        )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (F.col("content_share") >= rules.least_content_share)
    metrics_df = with_struct_fields(
        docs, make_sliced_udf(measure_quality, _METRICS_SCHEMA)("text")
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filter})
