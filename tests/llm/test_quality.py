"""Test the quality heuristics against a Python reference, and the CRF against exhaustive search."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.crf import ChainField
from footfall.llm.frames import in_fold
from footfall.llm.plans import read_corpus_table
from footfall.llm.quality import fit_line_labeller, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
    words_of,
)


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {n + i for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for i in range(8)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def labelled(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    return docs.join(labels, "doc_id")


@pytest.fixture(scope="module")
def labeller(labelled):
    return fit_line_labeller(labelled, labelled.filter(~in_fold(5, 0)))


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    crf = ChainField(
        rng.normal(size=(3, 2)), rng.normal(size=2), 2 * rng.normal(size=(2, 2))
    )
    lengths = rng.integers(0, 8, 60)
    features = rng.normal(size=(lengths.sum(), 3))
    expected = []
    for emissions in np.split(features @ crf.weights + crf.bias, lengths.cumsum()):
        path_scores = {
            path: sum(emissions[step, state] for step, state in enumerate(path))
            + sum(crf.transitions[transition] for transition in pairwise(path))
            for path in product((0, 1), repeat=len(emissions))
        }
        expected += max(path_scores, key=path_scores.get)
    assert crf.decode(features, lengths).tolist() == expected


def test_fitted_crf_outperforms_independent_classification():
    rng = np.random.default_rng(2)
    states = np.cumsum(rng.random(4000) < 0.05) % 2
    lengths = np.full(50, 40)
    features = (states + rng.normal(0, 0.7, 4000))[:, None]
    crf = ChainField.fit(features[:2000], states[:2000], lengths)
    baseline_accuracy = ((features[2000:, 0] > 0.5) == states[2000:]).mean()
    assert (
        crf.decode(features[2000:], lengths) == states[2000:]
    ).mean() > baseline_accuracy + 0.1


def test_quality_metrics_match_brute_force(spark, labeller, labelled):
    rng = random.Random(3)
    phrase = random_words(rng, 9)
    unique_words = [f"w{n}" for n in range(42)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\n\n\n \n \n#*$%&|<>!",
        " ".join(random_words(rng, 250_000)),
    ]
    texts += [" ".join(words) for words in (unique_words[:19], unique_words[:20])]
    texts += [" ".join(phrase + unique_words[:count] + phrase) for count in (41, 42)]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=40)) for _ in range(40)]
    texts += [row.text for row in labelled.select("text").head(200)]
    docs = create_documents_df(spark, texts * 2).withColumn("n_words", F.lit("old"))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_sorted_by_id(
        evaluate_quality(docs, labeller).select("doc_id", *columns)
    )
    assert [row[1:] for row in actual] == list(map(brute_force, texts)) * 2


def test_separates_high_and_low_quality_held_out_documents(labelled, labeller):
    evaluated_df = evaluate_quality(labelled.filter(in_fold(5, 0)), labeller).filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_content_ratio_determines_whether_document_is_kept(spark, labelled, labeller):
    prose_df = labelled.filter("quality = 1").select(
        F.explode(F.split("text", "\n")).alias("line")
    )
    lines = [
        row.line for row in prose_df.filter(F.length("line").between(400, 600)).head(4)
    ]
    rng = random.Random(4)
    menus = [
        " | ".join(f"{word}page" for word in random_words(rng, 40)) for _ in range(3)
    ]
    texts = ["\n".join([menus[0], "", *lines, menus[1]]), "\n".join([*menus, lines[0]])]
    actual = collect_sorted_by_id(
        evaluate_quality(create_documents_df(spark, texts), labeller)
    )
    assert [(row.boilerplate_lines, row.kept) for row in actual] == [
        ([0, 6], True),
        ([0, 1, 2], False),
    ]
