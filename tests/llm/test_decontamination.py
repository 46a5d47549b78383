"""Test spaced-seed decontamination against a brute-force check of every alignment."""

import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from footfall.llm.decontamination import (
    EQUAL_TOKENS,
    SEED_MASKS,
    WINDOW,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
)


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def has_overlap(doc_words, item_words):
    min_matches = min(len(item_words), 13)
    matches_by_offset = defaultdict(list)
    for item_pos, item_word in enumerate(item_words):
        for doc_pos in (
            doc_pos for doc_pos, word in enumerate(doc_words) if word == item_word
        ):
            matches_by_offset[doc_pos - item_pos].append(item_pos)
    spans = (
        b - a
        for matches in matches_by_offset.values()
        for a, b in zip(matches, matches[min_matches - 1 :])
    )
    return len(item_words) >= 8 and any(span < 16 for span in spans)


def test_seed_masks_tolerate_any_three_substitutions():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substitutions in combinations(range(WINDOW), WINDOW - EQUAL_TOKENS):
        assert any(placement.isdisjoint(substitutions) for placement in placements)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [random_words(rng, size) for size in (7, 8, 12, 13, 14, 16, 20, 40)]
    docs = []
    for _ in range(300):
        edit_rate = rng.choice([0, 0.1, 0.2, 0.3])
        edited = [
            "changed" if rng.random() < edit_rate else word
            for word in rng.choice(items)
        ]
        prefix = random_words(rng, rng.choice([0, 3, rng.randrange(490, 520)]))
        docs.append(
            prefix
            + edited[rng.choice([0, 0, 2]) :]
            + random_words(rng, rng.choice([0, 9]))
        )
    doc_texts, item_texts = (
        [" ".join(words) for words in dataset] for dataset in (docs, items)
    )
    actual = find_benchmark_overlaps(
        create_documents_df(spark, doc_texts), create_benchmark_df(spark, item_texts)
    ).collect()
    expected = {
        (i, j)
        for i, doc in enumerate(docs)
        for j, item in enumerate(items)
        if has_overlap(doc, item)
    }
    assert {(row.doc_id, row.item_id) for row in actual} == expected
    assert 60 < len(expected) < 240


def test_locates_edited_passage_at_end_of_long_document(spark):
    rng = random.Random(2)
    item = random_words(rng, 30)
    edited = [word.upper() + "," if i % 6 else "other" for i, word in enumerate(item)]
    docs = create_documents_df(
        spark, [" ".join(random_words(rng, 200_000)) + "\n" + "\n".join(edited)]
    )
    overlaps_df = find_benchmark_overlaps(
        docs, create_benchmark_df(spark, [None, "", *[" ".join(item)] * 2])
    )
    assert list(map(tuple, overlaps_df.collect())) == [(0, 2, 200_001, 200_030, 1)]
    plan = overlaps_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "InArrow", "Pandas", "Cartesian", "Nested")
    )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    item = " ".join(random_words(random.Random(3), 20))
    ids = [0, 0, *range(1, len(EDGE_CASE_TEXTS) + 1), None]
    extra_columns = {name: F.lit("mine") for name in ("seed", "tokens", "item_id")}
    docs = create_documents_df(
        spark, [item, item, *EDGE_CASE_TEXTS, item], ids
    ).withColumns(extra_columns)
    flagged_rows = collect_sorted_by_id(
        flag_contaminated(docs, create_benchmark_df(spark, [item]))
    )
    actual = [(row.contaminated, row.n_items, row.item_id) for row in flagged_rows]
    assert actual == [(True, 1, 0)] * 2 + [(False, 0, None)] * (len(ids) - 2)
    assert (
        collect_sorted_by_id(
            drop_contaminated(docs, create_benchmark_df(spark, [item]))
        )
        == collect_sorted_by_id(docs)[2:]
    )
