"""Test byte-level BPE against the pre-tokenizer regex and tiktoken."""

import random
import struct
import sys
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import bpe
from footfall.llm.arrays import to_byte_buffer
from footfall.llm.plans import byte_pair_vocabulary
from footfall.llm.pretokenize import piece_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"''stmdrevlS1²é語😀!  \n\t\xa0\x1c", "re", "ve", "ll"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pair_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_pretokenizer_matches_regex(texts):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(piece_offsets(data, offsets))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_code_point_encoding_matches_tiktoken(vocabulary, library):
    code_points = [cp for cp in range(0x33500) if not 0xD800 <= cp < 0xE000] + [
        sys.maxunicode
    ]
    text = "".join(f"{chr(cp)}'s" for cp in code_points)
    assert vocabulary.encode(pa.array([text]))[0][0].as_py() == library.encode_ordinary(
        text
    )


def test_short_long_and_cached_pieces_match_tiktoken(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 150)
    rng = random.Random(1)
    texts = ["".join(random_words(rng, count)) for count in range(1, 40)]
    texts += [
        char * count for char in "a =é" for count in (2, 3, 7, 64, 65, 1000, 30_000)
    ]
    for _ in range(4):
        batch = texts + random_words(rng, 60)
        actual = vocabulary.encode(pa.array(batch)).field("token_ids")
        assert actual.to_pylist() == list(map(library.encode_ordinary, batch))


def test_encode_decode_round_trips_edge_case_rows(spark, vocabulary, library):
    long_text = " ".join(random_words(random.Random(2), 300_000))
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "twice", "twice", long_text]
    docs = create_documents_df(spark, texts).withColumns(
        {"token_ids": F.lit("old"), "fields": F.lit(7)}
    )
    for row, text in zip(
        collect_sorted_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary)),
        texts,
    ):
        assert row.token_ids == library.encode_ordinary(text or "")
        lengths = map(len, library.decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == list(accumulate(lengths, initial=0))[:-1]
        assert (row.decoded, row.text, row.fields) == ((text or "").encode(), text, 7)


def test_selects_tokens_in_byte_range(spark, vocabulary):
    encoded_df = bpe.encode(
        create_documents_df(spark, ["the cat is on the table"]), vocabulary
    )
    sliced_df = encoded_df.withColumn(
        "token_ids", bpe.token_ids_in_byte_range(F.lit(5), F.lit(10))
    )
    assert bpe.decode(sliced_df, vocabulary).first().decoded == b" cat is"


def test_round_trip_uses_single_arrow_eval_node(spark, vocabulary, library):
    result_df = bpe.round_trip(create_documents_df(spark, EDGE_CASE_TEXTS), vocabulary)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    for row in result_df.collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.packed_ids == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)
        assert row.decoded.decode() == (row.text or "")


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # The input is deliberately invalid UTF-8.
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select("decoded")
    assert decoded_df.first()[0].decode() == "a�b"


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.ranks)]]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairVocabulary({b"a": 0})
