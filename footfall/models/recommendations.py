"""Product recommendations by implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008).

The factors are trained on all past views. The user-product score matrix is then computed in tiles
of bounded size, each of which emits only the top unseen products per user.
"""

import math
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import is_product_url, extract_page
from footfall.operators.joins import lookup
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.operators.ranking import top_per_group
from footfall.schemas import ADD_TO_CART
from footfall.shipping import ship_package
from footfall.sources.scratch import materialize

FACTORS = 16
ITERATIONS = 8
CONFIDENCE = 10.0
REGULARISATION = 1.0

# Weight of a session in which the product was added to the cart, relative to any other visit.
CART_WEIGHT = 2

# Maximum number of users and of products per tile, and the number of users scored per batch.
TILE_SIZE = 1 << 15
_USER_BATCH_SIZE = 128


def _build_key_index(interactions: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign each distinct value of `key` a deterministic 1-based index in `index_col`."""
    distinct_keys = interactions.select(key).distinct()
    counter = {index_col: RunningAggregate(F.sum, F.lit(1))}
    return materialize(
        with_running_aggregates(
            distinct_keys, [], [key], counter, F.pmod(F.hash(key), F.lit(1024))
        )
    )


def _top_unseen_items(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each user's top `k` unseen items from a tile of user and item factors and seen pairs."""
    users = tile[tile.item.isna()]
    items = tile[tile.user.isna()]
    seen = tile[tile.features.isna()]
    seen_rows = pd.Index(users.user).get_indexer(seen.user)
    seen_cols = pd.Index(items.item).get_indexer(seen.item)
    item_factors = np.stack(items.features).T
    limit = min(k, len(items))
    results = []
    for start in range(0, len(users), _USER_BATCH_SIZE):
        batch = users.iloc[start : start + _USER_BATCH_SIZE]
        scores = np.stack(batch.features).astype(float) @ item_factors
        in_batch = (start <= seen_rows) & (seen_rows < start + len(batch))
        scores[seen_rows[in_batch] - start, seen_cols[in_batch]] = -np.inf
        top_indices = np.argpartition(scores, -limit, axis=1)[:, -limit:]
        candidates = {
            "user": batch.user.to_numpy().repeat(limit),
            "item": items.item.to_numpy()[top_indices].ravel(),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
        results.append(pd.DataFrame(candidates)[np.isfinite(candidates["score"])])
    return pd.concat(results)


def _generate_candidates(ratings: DataFrame, k: int, tile_side: int) -> DataFrame:
    """Return (`user`, `item`, `score`) candidates that include each user's top `k` unseen items."""
    spark = ratings.sparkSession
    num_users, num_items = ratings.agg(F.max("user"), F.max("item")).first()
    if not num_users:
        return ratings.withColumnRenamed("rating", "score")
    als = ALS(rank=FACTORS, maxIter=ITERATIONS, regParam=REGULARISATION, seed=0)
    als.setImplicitPrefs(True).setAlpha(CONFIDENCE)
    model = als.setNumBlocks(spark.sparkContext.defaultParallelism).fit(ratings)
    num_blocks = {
        "user": math.ceil(num_users / tile_side),
        "item": math.ceil(num_items / tile_side),
    }

    def assign_blocks(id_col: str) -> Column:
        block_id = F.col(id_col) % num_blocks[id_col]
        all_blocks = F.sequence(F.lit(0), F.lit(num_blocks[id_col] - 1))
        return F.explode(
            F.when(block_id.isNull(), all_blocks).otherwise(F.array(block_id))
        )

    ship_package(spark)
    return (
        ratings.select("user", "item", F.lit(None).alias("features"))
        .union(model.userFactors.select("id", F.lit(None), "features"))
        .union(model.itemFactors.select(F.lit(None), "id", "features"))
        .withColumn("row", assign_blocks("user"))
        .withColumn("column", assign_blocks("item"))
        .repartition(math.prod(num_blocks.values()), "row", "column")
        .groupBy("row", "column")
        .applyInPandas(
            lambda tile: _top_unseen_items(tile, k),
            "user long, item long, score double",
        )
    )


def recommend_products(
    events: DataFrame, cutoff: datetime, k: int = 10, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return the top `k` products that each user had not seen by `cutoff`, ranked by score."""
    weight = F.when(F.col("event_type") == ADD_TO_CART, CART_WEIGHT).otherwise(1)
    interactions = materialize(
        events.where((F.col("processed_at") <= cutoff) & is_product_url())
        .groupBy("user_id", "session_id", extract_page().alias("product"))
        .agg(F.max(weight).alias("weight"))
        .groupBy("user_id", "product")
        .agg(F.log1p(F.sum("weight")).alias("rating"))
        .where(F.col("user_id").isNotNull())
    )
    users = _build_key_index(interactions, "user_id", "user")
    items = _build_key_index(interactions, "product", "item")
    ratings = lookup(lookup(interactions, users, ["user_id"]), items, ["product"])
    candidates = _generate_candidates(
        materialize(ratings.select("user", "item", "rating")), k, tile_side
    )
    top_items = top_per_group(
        candidates, ["user"], [F.desc("score"), "item"], k, "position"
    )
    recommendations = lookup(lookup(top_items, users, ["user"]), items, ["item"])
    return recommendations.select("user_id", "position", "product", "score")
