"""Exact top-k item co-occurrence for baskets of any size.

Baskets are split into chunks of bounded size, and each basket's chunk pairs are distributed across
all tasks, which count their item pairs before the shuffle. No task holds an entire large basket.

Most items that a crawler visits appear in no other basket. Such a singleton item (flagged `lone`)
co-occurs exactly once with every other item in its basket. Since ties are broken by ascending item,
it only needs to be paired with the basket's first few items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup, with_group_totals
from footfall.operators.ranking import top_per_group
from footfall.sources.scratch import materialize

CHUNK_ITEMS = 256


def _generate_chunked_pairs(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    num_chunks = F.ceil(F.count("*") / chunk_size).alias("cuts")
    with_chunk_counts = with_group_totals(basket_items, ["basket"], num_chunks)
    chunks = with_chunk_counts.groupBy(
        "basket", "cuts", F.pmod(F.xxhash64("item"), "cuts").alias("chunk")
    ).agg(F.collect_list("item").alias("items"))
    replicated = chunks.select(
        "basket", "chunk", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)), "items"
    )
    # Chunk pairs are small but expensive to process, so partitions must not be coalesced by size.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["basket", "row", "column"]
    left = replicated.toDF("basket", "row", "column", "items").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF("basket", "column", "row", "others").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .select(F.explode("items").alias("item"), "others")
        .select("item", F.explode("others").alias("other"))
    )


def _generate_singleton_pairs(basket_items: DataFrame, k: int) -> DataFrame:
    first_items = (
        top_per_group(basket_items, ["basket"], ["item"], k + 1, "place")
        .groupBy("basket")
        .agg(F.collect_list(F.struct("item", "lone")).alias("firsts"))
    )
    return (
        lookup(basket_items, first_items, ["basket"])
        .withColumn("first", F.explode("firsts"))
        .filter(F.col("lone") | F.col("first.lone"))
        .select("item", F.col("first.item").alias("other"))
    )


def top_cooccurring_items(
    basket_items: DataFrame, k: int, chunk_size: int = CHUNK_ITEMS
) -> DataFrame:
    """For each `item`, return the `k` `other` items that share the most `baskets` with it.

    `basket_items` has one row per `basket` and string `item`, and is read twice. `rank` starts at
    1; ties are broken by ascending item.
    """
    flagged = materialize(
        with_group_totals(basket_items, ["item"], (F.count("*") == 1).alias("lone"))
    )
    pair_counts = (
        _generate_chunked_pairs(flagged.filter(~F.col("lone")), chunk_size)
        .union(_generate_singleton_pairs(flagged, k))
        .filter(F.col("item") != F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("baskets"))
    )
    return top_per_group(pair_counts, ["item"], [F.desc("baskets"), "other"], k, "rank")
