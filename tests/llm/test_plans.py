"""Test the corpus plans and pipeline on typical, edge-case and empty tables."""

import random
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import definitions, plans
from footfall.llm.__main__ import main
from footfall.llm.plans import PLANS
from footfall.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_words,
    run_corpus_sql,
)

REFERENCE_SQL_BY_PLAN = {
    plans.near_duplicates: definitions.NEAR_DUPLICATES_SQL,
    plans.repeated_lines: definitions.REPEATED_LINES_SQL,
    plans.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
}


def write_corpus(data_dir, texts, toxic_labels, benchmark_texts):
    def build_table(id_column, **columns):
        ids = pa.array(range(len(next(iter(columns.values())))), pa.int64())
        return pa.table({id_column: ids, **columns})

    texts = pa.array(texts, pa.string())
    labels = pa.array(toxic_labels, pa.int32())
    null_strings = pa.nulls(len(texts), pa.string())
    null_ints = pa.nulls(len(texts), pa.int64())
    tables = {
        "documents": build_table(
            "doc_id",
            text=texts,
            lang=null_strings,
            source=null_strings,
            n_chars=null_ints,
        ),
        "labels": build_table("doc_id", quality=labels, toxic=labels),
        "pages": build_table("page_id", url=texts, html=texts),
        "benchmark": build_table(
            "item_id", text=pa.array(benchmark_texts, pa.string())
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module", params=["ordinary", "awkward", "null", "empty"])
def corpus(request, tiny_dir, tmp_path_factory):
    """Write the corpus tables and return their directory and the document count."""
    sample_texts = pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    texts_by_case = {
        "ordinary": sample_texts + EDGE_CASE_TEXTS * 3,
        "awkward": EDGE_CASE_TEXTS,
        "null": [None],
    }
    texts = texts_by_case.get(request.param, [])
    data_dir = tmp_path_factory.mktemp(request.param)
    return write_corpus(
        data_dir, texts, [0, 1, None, 1, 0, 1][: len(texts)], texts[:12]
    ), len(texts)


@pytest.fixture(scope="module")
def results(spark, corpus):
    """Run all plans concurrently to save time, and return their futures keyed by plan."""
    with ThreadPoolExecutor(len(PLANS)) as pool:
        return {
            p: pool.submit(lambda plan: plan(spark, corpus[0]).toArrow(), p)
            for p in PLANS
        }


@pytest.mark.parametrize("plan", PLANS)
def test_plan_returns_one_row_per_input_and_matches_reference_sql(
    corpus, results, plan
):
    (data_dir, n_docs), actual = corpus, results[plan].result()
    assert sorted(actual[0].to_pylist()) == list(range(n_docs))
    if plan in REFERENCE_SQL_BY_PLAN:
        assert_same_rows(actual, run_corpus_sql(data_dir, REFERENCE_SQL_BY_PLAN[plan]))


def test_report_checksums_match_outputs(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ["é a", None], [], [])
    token_ids = plans.byte_pair_vocabulary().encode(pa.array(["é a"]))[0][0].as_py()
    payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), "é a".encode(), b""
    ids_digest, text_digest, empty_digest = (
        sha256(payload).hexdigest() for payload in payloads
    )
    assert list(
        map(tuple, collect_sorted_by_id(plans.token_round_trip(spark, data_dir)))
    ) == [
        (0, len(token_ids), ids_digest, text_digest),
        (1, 0, empty_digest, empty_digest),
    ]
    main(["shard_assignment", data_dir, f"{data_dir}/report"])
    report_rows = [
        row[1:4]
        for row in collect_sorted_by_id(spark.read.parquet(f"{data_dir}/report"))
    ]
    assert report_rows == [(20, zlib.crc32(payloads[1]), "rows"), (16, 0, "rows")]


def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    texts = pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(texts))
    ]

    def compute_scores(held_out_label):
        labels = [
            held_out_label if is_held_out else doc_id % 2
            for doc_id, is_held_out in enumerate(held_out_mask)
        ]
        return collect_sorted_by_id(
            plans.toxicity_scores(spark, write_corpus(tmp_path, texts, labels, []))
        )

    assert (actual := compute_scores(0)) == compute_scores(1)
    assert [row.held_out for row in actual] == held_out_mask


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 150)) for _ in range(120)]
    benchmark_text = " ".join(random_words(rng, 25))
    footer = "Subscribe to our newsletter today"
    # The insults are synthetic test data.
    texts[:30] = [f"{text} wretched blockhead" for text in texts[:30]]
    texts[40:43] = [f"{text}\n{footer}" for text in texts[40:43]]
    texts += [
        texts[50],
        f"{texts[51]} and more",
        f"{texts[0][:400]} {benchmark_text}",
        None,
        "",
    ]
    data_dir = write_corpus(tmp_path, texts, [1] * 30 + [0] * 60, [benchmark_text])

    docs = plans.read_corpus_table(spark, data_dir, "documents").withColumn(
        "kept", F.lit(7)
    )
    input_dtypes = docs.dtypes
    expected_ids = set(range(len(texts)))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(30), [], [120, 121], [122]]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        expected_ids -= set(dropped_ids)
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    cleaned_rows = collect_sorted_by_id(docs)
    assert [row.doc_id for row in cleaned_rows if footer in (row.text or "")] == [42]
    assert all(
        row.n_chars == len(row.text) for row in cleaned_rows if row.text is not None
    )

    token_rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    decoded = plans.byte_pair_vocabulary().decode(
        pa.array([row.token_ids for row in token_rows])
    )
    assert decoded.to_pylist() == [(row.text or "").encode() for row in cleaned_rows]
    assert all(row.round_trip for row in token_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
