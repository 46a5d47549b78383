"""Test the subword lattice against exhaustive segmentation, and counts against plain Python."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.frames import filter_most_frequent
from footfall.llm.lm_scoring import (
    EM_STEPS,
    PRIOR_PSEUDOCOUNT,
    SubwordLattice,
    score_documents,
)
from footfall.llm.plans import PIECE_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
    words_of,
)


@pytest.fixture(scope="module")
def lattice():
    return SubwordLattice.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def segmentation_probabilities(pieces, text):
    if not text:
        yield 1.0
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            prefix_prob = math.exp(pieces[text[:end]])
            yield from (
                prefix_prob * suffix_prob
                for suffix_prob in segmentation_probabilities(pieces, text[end:])
            )


def forward_backward(pieces, word):
    """Return a word's natural-log probability and the expected counts of its pieces."""
    text = f" {word}".encode()
    spans = (
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
    )
    arcs = [
        (start, end, text[start:end])
        for start, end in spans
        if text[start:end] in pieces
    ]
    alpha = [0.0] + [-math.inf] * len(text)
    beta = [-math.inf] * len(text) + [0.0]
    for start, end, piece in arcs:
        alpha[end] = np.logaddexp(alpha[end], alpha[start] + pieces[piece])
    expected_counts = Counter()
    for start, end, piece in reversed(arcs):
        beta[start] = np.logaddexp(beta[start], pieces[piece] + beta[end])
        expected_counts[piece] += math.exp(
            alpha[start] + pieces[piece] + beta[end] - alpha[-1]
        )
    return alpha[-1], expected_counts


def learned_scores(lattice, counts, tokens):
    """Return each token's log10 probability after training on `counts`. None is the EOS token."""
    prior = pieces = lattice.pieces
    words = [token for token in counts if token]
    for _ in range(EM_STEPS):
        piece_counts = Counter(
            {
                piece: PRIOR_PSEUDOCOUNT * math.exp(score)
                for piece, score in prior.items()
            }
        )
        for word in words:
            piece_counts.update(forward_backward(pieces, word)[1])
        scale = (1 - 10**lattice.end_score) / math.fsum(piece_counts.values())
        pieces = {
            piece: math.log(count * scale) for piece, count in piece_counts.items()
        }
    count_of_counts = Counter(counts[word] for word in words)
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    scores = {}
    for token in tokens:
        log_weight = (
            forward_backward(pieces, token)[0]
            if token
            else lattice.end_score * math.log(10)
        )
        log_weight += math.log(discount * len(counts) + 1)
        if token in counts:
            log_weight = math.log(math.exp(log_weight) + counts[token] - discount)
        scores[token] = log_weight / math.log(10) - math.log10(counts.total() + 1)
    return scores


@pytest.mark.parametrize(
    "word", ["a", "the", "unrelated", "école", "語😀", "\x00", "a▁b"]
)
def test_forward_algorithm_sums_over_all_segmentations(lattice, word):
    expected = math.log10(
        math.fsum(segmentation_probabilities(lattice.pieces, f" {word}".encode()))
    )
    assert lattice.word_score(word.encode()) == pytest.approx(expected, rel=1e-12)


def test_model_is_normalized_and_scores_real_words_higher(lattice):
    total = math.fsum(map(math.exp, lattice.pieces.values())) + 10**lattice.end_score
    assert total == pytest.approx(1)
    assert lattice.word_score(b"information") > lattice.word_score(b"nfoimtarnio") + 5
    assert -math.inf < lattice.word_score(b"xq" * 20_000) < -10_000


def test_normalization_preserves_probability_ratios():
    pieces = SubwordLattice({" a": -1.5, "b": -2.5, "c": -30.5}).pieces
    assert (
        pieces[b" a"] - pieces[b"b"] == pytest.approx(1)
        and pieces[b"z"] == pieces[b"c"]
    )


@pytest.mark.parametrize(
    ("broadcast_words", "every"), [(10**6, 3), (20, 3), (0, 3), (20, 1)]
)
def test_scores_match_python_reference(spark, lattice, broadcast_words, every):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, size)) for size in (*range(30), 9000)]
    texts += [*EDGE_CASE_TEXTS * 2, "w" * 500, "very long " * 150_000]
    ids = [i // 2 for i in range(len(texts))]
    tokenized_docs = [[*words_of(ascii_lower(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in zip(ids, tokenized_docs)
        if doc_id % every
        for token in tokens
    )
    total, expected = counts.total(), []
    token_scores = learned_scores(lattice, counts, set().union(*tokenized_docs))
    for doc_id, tokens in zip(ids, tokenized_docs):
        base_score = math.fsum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        score = math.fsum(token_scores[token] for token in tokens)
        n_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                not doc_id % every,
                len(tokens),
                n_in_vocab,
                total,
                base_score,
                score,
            )
        )

    docs = create_documents_df(spark, texts, ids).withColumns(
        {"word": F.lit(1), "score": F.lit(2)}
    )
    actual = score_documents(
        docs, lattice, F.col("doc_id") % every == 0, broadcast_words
    ).collect()
    for rows in (actual, expected):
        rows.sort(key=lambda row: (*row[:5], round(row[6], 5)))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row, rel=1e-10)


def test_expected_counts_are_weighted_by_segmentation_probability():
    toy_lattice = SubwordLattice({" a": -1.5, "b": -2.5, " ab": -3.5, "c": -300.5})
    pieces = toy_lattice.pieces
    whole_prob = math.exp(pieces[b" ab"])
    split_prob = math.exp(pieces[b" a"] + pieces[b"b"])
    piece_counts = dict(
        zip(pieces, toy_lattice.expected_uses(pa.array(["ab", "a", "ab"])))
    )
    assert piece_counts[b" ab"] == pytest.approx(
        2 * whole_prob / (whole_prob + split_prob)
    )
    assert (
        piece_counts[b" a"] - 1
        == pytest.approx(piece_counts[b"b"])
        == 2 - piece_counts[b" ab"]
    )


def test_held_out_scores_are_comparable_to_unigram_baseline(spark, lattice):
    rng = random.Random(2)
    docs = create_documents_df(
        spark, [" ".join(random_words(rng, 300)) for _ in range(140)]
    )
    rows = (
        score_documents(docs, lattice, F.col("doc_id") % 7 == 2)
        .filter("held_out")
        .collect()
    )
    assert len(rows) == 20 and all(1.2 * row.base_score < row.score < 0 for row in rows)


def test_scores_depend_on_training_data_without_held_out_leakage(spark, lattice):
    def compute_score(train_text, held_out_text):
        docs = create_documents_df(spark, ["guhaje", held_out_text, train_text])
        return collect_sorted_by_id(
            score_documents(docs, lattice, F.col("doc_id") < 2)
        )[0].score

    related = "guha gujeha hajegu guje"
    unrelated = "some other words"
    score = compute_score(related, unrelated)
    assert score == pytest.approx(
        compute_score(related, "guhaje guhaje guhaha"), rel=1e-12
    )
    assert score > compute_score(unrelated, unrelated) + 1


def test_filter_most_frequent_respects_limit(spark):
    counts_df = spark.createDataFrame(
        [(n,) for n in (1, 2, 3, 4, 4, 7, 8, 100)], "uses long"
    )
    row_counts = [
        filter_most_frequent(counts_df, "uses", limit).count()
        for limit in (0, 1, 4, 5, 8)
    ]
    assert row_counts == [0, 1, 2, 5, 8]
