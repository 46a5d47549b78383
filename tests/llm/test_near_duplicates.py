"""Test HyperMinHash estimates, and check near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.arrays import to_byte_buffer
from footfall.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    SimilarityConfig,
    estimate_jaccard,
    sketch,
)
from footfall.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
    words_of,
)


def brute_force_near_duplicates(texts, width):
    shingle_sets = []
    for words in (words_of(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = list(range(len(texts)))
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            min_group, max_group = sorted((groups[id_a], groups[id_b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return words


def make_mixed_corpus(max_edits):
    """Build a large cluster with near-duplicated outliers, an edit chain and shared-footer texts."""
    rng = random.Random(3)
    base = random_words(rng, 120)
    footer = random_words(rng, 60)
    chain = [random_words(rng, 120)]
    cluster = [
        apply_random_edits(rng, base, rng.randint(0, max_edits)) for _ in range(120)
    ]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], max_edits // 3))
    footer_docs = [random_words(rng, rng.randint(5, 40)) + footer for _ in range(40)]
    near_dups = [apply_random_edits(rng, words, 1) for words in cluster[:40]]
    texts = [
        " ".join(words)
        for words in cluster + near_dups + chain + footer_docs + [base] * 50
    ]
    texts += EDGE_CASE_TEXTS * 2 + [
        "a b c d e",
        "A b c d e f",
        "a b c d e f g h i",
        "ONE",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, most_edits, block_docs", [(2, 12, 256), (2, 12, 4), (5, 6, 9)]
)
def test_groups_match_brute_force(spark, width, most_edits, block_docs):
    texts = make_mixed_corpus(most_edits)
    actual_df = near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityConfig(width), block_docs
    )
    assert list(
        map(tuple, collect_sorted_by_id(actual_df))
    ) == brute_force_near_duplicates(texts, width)


def estimate_pairwise_jaccard(texts):
    sketches = sketch(pa.array(texts), 1)
    registers = (
        to_byte_buffer(sketches.field("registers"))[0]
        .view(REGISTER_DTYPE)
        .reshape(-1, NUM_BUCKETS)
    )
    shingle_counts = sketches.field("n_shingles").to_numpy()
    return estimate_jaccard(registers, shingle_counts, *np.triu_indices(len(texts), 1))[
        0
    ]


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (2000, 1000)])
def test_estimate_approximates_exact_jaccard(shared, own):
    shared_words = [f"c{n}" for n in range(shared)]
    texts = [
        " ".join(shared_words + [f"{doc_id}-{n}" for n in range(own)])
        for doc_id in range(20)
    ]
    assert estimate_pairwise_jaccard(texts).mean() == pytest.approx(
        shared / (shared + 2 * own), abs=0.05
    )


def test_estimate_corrects_for_random_collisions():
    estimates = estimate_pairwise_jaccard(
        [" ".join(f"{doc_id}-{n}" for n in range(3000)) for doc_id in range(150)]
    )
    assert estimates.min() < -1e-4 < 1e-4 < estimates.max()
    assert abs(estimates.mean()) < 4e-5


def test_lsh_banding_meets_target_false_negative_rate():
    assert SimilarityConfig().banding == (35, 5)
    with pytest.raises(ValueError, match="cannot find"):
        assert SimilarityConfig(percent=1).banding


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(random.Random(4), 250_000)
    texts = [
        " ".join(words),
        " ".join(words[9:]),
        "same",
        "same",
        "same",
        "same",
        None,
        None,
    ]
    docs = create_documents_df(spark, texts, [7, 5, 1, 1, 2, None, 8, 9]).withColumn(
        "kept", F.lit("mine")
    )
    actual = collect_sorted_by_id(drop_near_duplicates(docs).drop("text"))
    assert list(map(tuple, actual)) == [
        (doc_id, "mine") for doc_id in (1, 5, 8, 9, None)
    ]


def test_id_with_multiple_texts_merges_their_components(spark):
    rng = random.Random(5)
    text_a, text_b, unrelated = (" ".join(random_words(rng, 100)) for _ in range(3))
    texts = [text_a, text_a, text_b, text_b, f"{text_b} and more", unrelated]
    actual = collect_sorted_by_id(
        near_duplicate_groups(create_documents_df(spark, texts, [3, 5, 5, 7, 9, 11]))
    )
    assert [row.component_id for row in actual] == [3, 3, 3, 3, 3, 11]


def test_heavily_duplicated_row_is_compared_and_kept_once(spark):
    text = " ".join(random_words(random.Random(6), 40))
    docs = create_documents_df(
        spark, [text] * 30_000 + [f"{text} too"], [1] * 30_000 + [2]
    )
    assert list(map(tuple, drop_near_duplicates(docs).collect())) == [(1, text)]
