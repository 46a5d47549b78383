"""Detect benchmark contamination in a corpus with spaced seeds, using only DataFrame operations.

A seed is the hash of the tokens that a mask selects from a window (Ma, Tromp and Li, 2002). A
changed token breaks every contiguous n-gram containing it, but not the seeds whose mask skips it. A
seed shared by a document and a benchmark item is a hit, verified by comparing the tokens around it.

Tokens are lowercased runs of letters and digits, so case, punctuation and whitespace are ignored.
The corpus is scanned once. Its seeds are prefiltered with a bounded-size Bloom filter, so only
likely hits are shuffled, regardless of benchmark size.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import with_doc_aggregate
from footfall.sources.scratch import materialize

# An overlap requires `EQUAL_TOKENS` matches within `WINDOW` tokens. The masks are lossless at this
# threshold: wherever the three mismatches fall, at least one mask avoids them.
EQUAL_TOKENS, WINDOW = 13, 16
SEED_MASKS = ("11101011", "11001000111")

# Shorter items are too common to indicate contamination, and are too short for any mask.
MIN_ITEM_TOKENS = min(map(len, SEED_MASKS))

# Maximum number of rows (two longs each) in the blocked Bloom filter, regardless of seed count.
BLOOM_FILTER_WORDS = 1 << 20

_LEFT_CONTEXT_TOKENS = WINDOW - MIN_ITEM_TOKENS
_BLOCK_TOKENS = 512


def _tokens() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "tokens"
    )


def _seed_hash(mask: str) -> Column:
    positions = [
        position
        for position, bit in enumerate(mask, _LEFT_CONTEXT_TOKENS)
        if bit == "1"
    ]
    seed_tokens = (F.get("block", F.col("offset") + position) for position in positions)
    return F.xxhash64(F.lit(int(mask, 2)), *seed_tokens)


def _with_seeds(tokens_df: DataFrame) -> DataFrame:
    """Explode `tokens` into one row per `position` and mask, with its `seed`.

    Tokens are split into overlapping blocks first, so exploded rows do not each carry a long text.
    """
    padded = F.concat(F.array_repeat(F.lit(""), _LEFT_CONTEXT_TOKENS), "tokens")
    max_position = F.greatest(
        F.array_size("tokens") - _LEFT_CONTEXT_TOKENS - MIN_ITEM_TOKENS, F.lit(0)
    )
    blocks = F.transform(
        F.sequence(F.lit(0), max_position, F.lit(_BLOCK_TOKENS)),
        lambda start: F.slice(
            "tokens", start + 1, _LEFT_CONTEXT_TOKENS + _BLOCK_TOKENS + WINDOW
        ),
    )
    max_offset = F.least(
        F.array_size("block") - _LEFT_CONTEXT_TOKENS - MIN_ITEM_TOKENS,
        F.lit(_BLOCK_TOKENS - 1),
    )
    return (
        tokens_df.withColumn("tokens", padded)
        .select("*", F.posexplode(blocks).alias("number", "block"))
        .withColumn(
            "offset",
            F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset))),
        )
        .withColumn("seed", F.explode(F.array(*map(_seed_hash, SEED_MASKS))))
        .withColumn("position", F.col("number") * _BLOCK_TOKENS + F.col("offset"))
    )


def _context_tokens() -> Column:
    return F.slice("block", F.col("offset") + 1, _LEFT_CONTEXT_TOKENS + WINDOW)


def _prefilter_seeds(doc_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Keep rows whose `seed` is in `item_seeds_df`, plus a few Bloom filter false positives."""
    word_index = F.pmod("seed", F.lit(BLOOM_FILTER_WORDS))
    bit_template = "shiftleft(1L, CAST(shiftrightunsigned(seed, {}) & 63 AS INT))"
    bits = F.expr(" | ".join(map(bit_template.format, (40, 46, 52, 58))))
    bloom_filter_df = item_seeds_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bits).alias("bits")
    )
    return doc_seeds_df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("word")
    ).filter(F.col("bits").bitwiseAND(bits) == bits)


def _bitwise_or_all(masks: Iterable[Column]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _verify_hits(hits_df: DataFrame) -> DataFrame:
    """Keep hits with enough matching context tokens, and add the `start` and `end` of the match.

    Each context token maps to one bit, so testing a window takes only a shift and a bit count.
    """

    def match_bit(position: int) -> Column:
        doc_token = F.get("ours", position)
        item_token = F.get("theirs", position)
        return F.when(
            (doc_token == item_token) & (doc_token != ""), 1 << position
        ).otherwise(0)

    def window_overlap_bits(start: int) -> Column:
        window_bits = F.col("equal").bitwiseAND((1 << WINDOW) - 1 << start)
        return F.when(
            F.bit_count(window_bits) >= F.col("needed"), window_bits
        ).otherwise(0)

    # Wrap each bitmask in explode() so the optimizer does not inline its expression at every use.
    match_mask = F.explode(
        F.array(_bitwise_or_all(map(match_bit, range(_LEFT_CONTEXT_TOKENS + WINDOW))))
    )
    overlap_mask = F.explode(
        F.array(
            _bitwise_or_all(map(window_overlap_bits, range(_LEFT_CONTEXT_TOKENS + 1)))
        )
    )
    bits = F.col("overlap")
    context_start = F.col("position") - _LEFT_CONTEXT_TOKENS
    return (
        hits_df.withColumn("equal", match_mask)
        .withColumn("overlap", overlap_mask)
        .filter(bits != 0)
        .withColumn("start", context_start + F.bit_count(bits.bitwiseAND(-bits) - 1))
        .withColumn("end", context_start + F.length(F.bin(bits)))
    )


def find_benchmark_overlaps(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return one row per overlapping `doc_id`, `item_id` and alignment.

    An overlap requires 13 of 16 aligned tokens to match, which includes every shared 13-gram. An
    item of 8 to 12 tokens must match in full; shorter, empty and null texts never match. `start`
    and `end` are the overlap's token offsets in the document, and `item_start` is its start in the
    item. Items are deduplicated by tokens, keeping the lowest id. Duplicate document rows also
    count once.
    """
    items_df = benchmark_df.groupBy(_tokens()).agg(F.min("item_id").alias("item_id"))
    item_seeds_df = _with_seeds(
        items_df.withColumn("needed", F.least(F.size("tokens"), F.lit(EQUAL_TOKENS)))
    )
    item_contexts_df = item_seeds_df.select(
        "seed",
        "item_id",
        "needed",
        F.col("position").alias("place"),
        _context_tokens().alias("theirs"),
    )
    doc_seeds_df = _with_seeds(docs_df.select("doc_id", _tokens()))
    doc_contexts_df = _prefilter_seeds(doc_seeds_df, item_seeds_df).select(
        "seed", "doc_id", "position", _context_tokens().alias("ours")
    )
    # Avoid a broadcast join: Spark estimates from file size, but seeds are hundreds of times larger.
    return (
        _verify_hits(doc_contexts_df.join(item_contexts_df.hint("merge"), "seed"))
        .groupBy(
            "doc_id", "item_id", (F.col("position") - F.col("place")).alias("shift")
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("item_start", F.col("start") - F.col("shift"))
        .drop("shift")
    )


def flag_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Add a `contaminated` flag, the overlapping item count `n_items`, and the lowest `item_id`.

    Rows with the same `doc_id` get the same result, and rows with a null id are never flagged.
    Existing columns with the output names are replaced.
    """
    pairs_df = (
        find_benchmark_overlaps(docs_df, benchmark_df)
        .select("doc_id", "item_id")
        .distinct()
    )
    summary = F.struct(F.count("*").alias("count"), F.min("item_id").alias("lowest"))
    joined_df, summary_col = with_doc_aggregate(docs_df, pairs_df, summary)
    output_columns = {
        "contaminated": F.col(summary_col).isNotNull(),
        "n_items": F.coalesce(F.col(summary_col)["count"], F.lit(0)),
        "item_id": F.col(summary_col)["lowest"],
    }
    return joined_df.withColumns(output_columns).drop(summary_col)


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    contaminated_df = materialize(
        find_benchmark_overlaps(docs_df, benchmark_df).select("doc_id").distinct()
    )
    return docs_df.join(
        contaminated_df, docs_df["doc_id"] == contaminated_df["doc_id"], "left_anti"
    )
