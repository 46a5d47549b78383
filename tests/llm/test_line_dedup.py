"""Test the cuckoo filter, and compare the line index to a Python reference after updates."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from footfall.llm.cuckoo import CuckooFilter
from footfall.llm.line_dedup import LineIndex, LineDedupRule, dedupe_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    create_documents_df,
)

FOOTER = "Subscribe to our newsletter today"


def brute_force_line_dedup(texts_by_id: dict):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line, rows = defaultdict(set), []
    for doc_id, text in texts_by_id.items():
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        k: max(ids) for k, ids in ids_by_line.items() if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in sorted(texts_by_id.items()):
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return rows


def test_cuckoo_filter_has_no_false_negatives():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 105_000)
    cuckoo = CuckooFilter.holding(hashes[:5000].tolist())
    for value in hashes[:2500].tolist():
        cuckoo.delete(value)
    is_member = CuckooFilter(cuckoo.to_bytes()).contains(hashes)
    assert is_member[2500:5000].all() and is_member.sum() < 2520


def test_cuckoo_evictions_allow_high_load_factor():
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63, 1025)
    cuckoo = CuckooFilter(bytes(2048))
    assert (
        all(map(cuckoo.insert, hashes[:940].tolist()))
        and cuckoo.contains(hashes[:940]).all()
    )
    assert not all(map(cuckoo.insert, hashes[940:].tolist()))


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(3)
    pool = [FOOTER, f" {FOOTER.upper()}\r", "é" * 19, "é" * 20, "É" * 20, " " * 30, ""]
    pool += [f"a line that only some documents have {n}" for n in range(150)]
    texts = [
        "\n".join(rng.choices(pool, [30] * 7 + [1] * 150, k=9)) for _ in range(100)
    ]
    texts += [*EDGE_CASE_TEXTS * 3, FOOTER, f"{FOOTER}\nown\n" * 60_000, FOOTER]
    actual_df = dedupe_lines(create_documents_df(spark, texts))
    assert list(map(tuple, collect_sorted_by_id(actual_df))) == brute_force_line_dedup(
        dict(enumerate(texts))
    )


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(4)
    pool = [f"this is the shared line number {n}" for n in range(200)]
    texts_by_id = {
        doc_id: "\n".join([FOOTER, *rng.sample(pool, 12)]) for doc_id in range(60)
    }

    def create_docs(ids):
        return create_documents_df(spark, [texts_by_id[doc_id] for doc_id in ids], ids)

    def assert_index_consistent(index, ids):
        expected = brute_force_line_dedup(
            {doc_id: texts_by_id[doc_id] for doc_id in ids}
        )
        assert (
            list(map(tuple, collect_sorted_by_id(index.clean(create_docs(ids)))))
            == expected
        )
        slots = np.frombuffer(
            b"".join(row.slots for row in index.filters.collect()), np.uint16
        )
        assert np.count_nonzero(slots) == index.counts.filter("n_docs >= 3").count()

    initial_index = LineIndex.empty(spark, LineDedupRule(shards=2)).insert(
        create_docs(range(5))
    )
    initial_index.insert(create_docs(range(3, 60))).save(str(tmp_path / "index"))
    index_after_insert = LineIndex.load(spark, str(tmp_path / "index"))
    assert_index_consistent(index_after_insert, range(60))
    index_after_delete = index_after_insert.delete(spark.range(5, 99).toDF("doc_id"))
    assert_index_consistent(index_after_delete, range(5))
    assert sorted(index_after_delete.counts.collect()) == sorted(
        initial_index.counts.collect()
    )


def test_counts_duplicate_rows_once_and_preserves_columns(spark):
    rare_line = "this line is in two documents only"
    docs = create_documents_df(
        spark, [f"{FOOTER}\n{rare_line}"] * 4 + [FOOTER], [1, 1, 2, None, 3]
    )
    docs = docs.withColumns({name: F.lit(0) for name in ("key", "findings", "n_lines")})
    deduped_df = dedupe_lines(docs, counted=False)
    assert deduped_df.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(deduped_df)] == [rare_line] * 3 + [
        FOOTER,
        f"{FOOTER}\n{rare_line}",
    ]
