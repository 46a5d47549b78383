"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.llm.substring_dedup import dedupe_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
    words_of,
)


def brute_force_substring_dedup(texts, width):
    first_id_by_window, rows = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (
                first_id_by_window.setdefault(
                    " ".join(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        rows.append(
            (
                len(words),
                len(removed_positions),
                [w for i, w in enumerate(words) if i not in removed_positions],
            )
        )
    return rows


def removed(spark, texts, *dedup_args):
    rows = collect_sorted_by_id(
        dedupe_substrings(create_documents_df(spark, texts), *dedup_args)
    )
    return [(row.n_words, row.n_removed, words_of(row.text)) for row in rows]


@pytest.mark.parametrize(
    "width, crowded_docs", [(50, 1000), (50, 5), (9, 1), (9, 4), (1, 1000)]
)
def test_substring_dedup_matches_brute_force(spark, width, crowded_docs):
    rng = random.Random(1)
    passage = random_words(rng, 140)
    texts = EDGE_CASE_TEXTS * 2
    for length in [width - 1, width, width + 1, 2 * width] * 25:
        start = rng.randrange(40)
        padding = [random_words(rng, rng.randrange(60)) for _ in range(2)]
        words = (
            padding[0]
            + passage[start : start + length] * rng.randint(1, 2)
            + padding[1]
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    texts += [" ".join(rng.choices("ab", k=70)) for _ in range(20)]
    texts += [" ".join(passage).upper(), " ".join(random_words(rng, 60) * 3)]
    rng.shuffle(texts)
    assert removed(spark, texts, width, crowded_docs) == brute_force_substring_dedup(
        texts, width
    )


def test_removes_only_previously_seen_passages_from_long_document(spark):
    words = random_words(random.Random(2), 200_000)
    texts = [
        " ".join(part) for part in (words[-50:], words[1000:1049], words, words[5:])
    ]
    assert removed(spark, texts) == brute_force_substring_dedup(texts, 50)


def test_deduplicates_bucket_larger_than_one_batch(spark):
    docs = spark.range(0, 300, 1, 6).select(
        (299 - F.col("id")).alias("doc_id"), F.lit("x" * 99_999 + " y").alias("text")
    )
    unchanged_df = dedupe_substrings(docs, width=2).filter("n_removed < 2")
    assert [row.doc_id for row in unchanged_df.collect()] == [0]


def test_preserves_whitespace_duplicate_rows_and_extra_columns(spark):
    docs = create_documents_df(
        spark, ["a b c"] * 3 + ["x\ta b\nc\n\ny  z"] * 2, [1, 1, None, 2, 2]
    )
    rows = collect_sorted_by_id(
        dedupe_substrings(docs.withColumns({"start": F.lit(7), "removed": F.lit(0)}), 3)
    )
    unchanged = ("a b c", 7, [])
    deduped = ("x\ty  z", 7, [(1, 4)])
    assert [(row.text, row.start, row.removed) for row in rows] == [
        unchanged,
        unchanged,
        deduped,
        deduped,
        unchanged,
    ]


def test_span_is_clipped_to_shorter_text_with_duplicate_id(spark):
    rng = random.Random(6)
    passage, unique_text = (" ".join(random_words(rng, count)) for count in (80, 30))
    rows = [(1, passage), (2, passage), (2, "short text"), (3, unique_text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    actual = (
        dedupe_substrings(docs)
        .select("doc_id", "n_words", "n_removed", "text")
        .collect()
    )
    expected = [
        (1, 80, 0, passage),
        (2, 2, 2, ""),
        (2, 80, 80, ""),
        (3, 30, 0, unique_text),
    ]
    assert sorted(map(tuple, actual)) == expected
