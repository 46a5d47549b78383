"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\r\n\x0b\x0c ",
    "one",
    "One two",
    " padded  words\tand\r\nbreaks \n",
    "no\xa0break is\x1fASCII\x85space",
    "ÉCOLE École école İstanbul ß 語 😀",
    "nul\x00inside",
    "again " * 300,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def create_documents_df(spark, texts, ids=None):
    """Create a multi-partition DataFrame of documents, numbered from 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )
    return df.repartition(3)


def collect_sorted_by_id(df, key="doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(query))
