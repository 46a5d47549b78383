"""Plans that run each corpus operator on a directory of Parquet tables and return a compact report.

The directory contains `documents`, `labels`, `benchmark` and `pages`. When an operator returns text
or token ids, the report contains their digests instead, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe
from footfall.llm.decontamination import flag_contaminated
from footfall.llm.frames import in_fold
from footfall.llm.hyperminhash import SimilarityConfig
from footfall.llm.line_dedup import dedupe_lines
from footfall.llm.lm_scoring import SubwordLattice, score_documents
from footfall.llm.near_duplicates import near_duplicate_groups
from footfall.llm.quality import fit_line_labeller, evaluate_quality
from footfall.llm.sharding import shard_files
from footfall.llm.substring_dedup import dedupe_substrings
from footfall.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from footfall.llm.warc import read_records, resolve_revisits, write_archives
from footfall.sources.files import Location
from footfall.sources.scratch import materialize, scratch_folder

BYTE_PAIR_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# Storage overhead per document in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename} in tokenizer_dir or TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def _encode_utf8(text: Column | str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def byte_pair_vocabulary(tokenizer_dir: str | None = None) -> bpe.BytePairVocabulary:
    """Load the multilingual byte-level BPE vocabulary from `tokenizer_dir` or `$TOKENIZER_DIR`."""
    return bpe.BytePairVocabulary.load(_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir))


def _is_toxicity_holdout() -> Column:
    return in_fold(5, 0)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the `labels` table, holding out one fifth for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity(_read_documents(spark, data_dir), train_labels)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; report its token count and digests of its ids and bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), byte_pair_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the copy to keep."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words)
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle, with its size and checksum.

    Shards are balanced by row count (`law` is `rows`). Changing the number of shards requires a
    full reshuffle, so `grown_shard` is always null.
    """
    return shard_files(spark, f"{data_dir}/documents.parquet", shards).select(
        "doc_id",
        (
            F.octet_length(_encode_utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(_encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    labeller = fit_line_labeller(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = evaluate_quality(docs, labeller)
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and list the stored records."""
    archive_dir = Location(spark, scratch_folder(spark, "archives"))
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir.path)
    archive_dir.remove_on_exit_if_own()
    headers_df = materialize(read_records(spark, archive_dir.path, payloads=False))
    return resolve_revisits(headers_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether its label was held out."""
    score = toxicity_score("text", toxicity_model(spark, data_dir))
    return (
        _read_documents(spark, data_dir)
        .select(
            "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped boilerplate lines and a digest of the rest."""
    digest = F.sha2(_encode_utf8("text"), 256).alias("kept_sha256")
    return dedupe_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by substring deduplication and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(_encode_utf8(normalized_text), 256).alias("kept_sha256")
    deduped_df = dedupe_substrings(_read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words changed."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark_df).drop(
        "text"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's likelihood, holding out one seventh of them from all training."""
    lattice = SubwordLattice.load(_tokenizer_path(PIECE_FILE, tokenizer_dir))
    return score_documents(
        _read_documents(spark, data_dir), lattice, held_out=in_fold(7, 2)
    )


PLANS = (
    token_round_trip,
    near_duplicates,
    shard_assignment,
    quality_verdicts,
    archive_round_trip,
    toxicity_scores,
    repeated_lines,
    repeated_passages,
    benchmark_contamination,
    language_model_scores,
)
