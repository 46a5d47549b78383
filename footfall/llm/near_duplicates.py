"""Near-duplicate clustering with HyperMinHash LSH, without enumerating all pairs in a cluster.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Split the registers into LSH bands. Documents that share a band form a *neighbourhood*.
   Overlapping buckets are merged, so a document is in one or two neighbourhoods, not one per band.
3. Partition neighbourhoods into *tiles* of bounded size. Within a tile, the collision-corrected
   Jaccard estimate selects the candidates whose text is fetched. Pairs are then verified on their
   exact shingle sets, skipping those already connected, and the task emits only a spanning forest.
4. A neighbourhood too large for one tile is first randomly partitioned into tiles twice, which
   connects a large duplicate cluster at linear cost. Every document outside its largest component
   is then compared with all the others, tile by tile, so no edge is missed.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import to_byte_buffer
from footfall.llm.batches import map_groups, make_sliced_udf
from footfall.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    SimilarityConfig,
    find_candidate_pairs,
    sketch,
)
from footfall.operators.graph import find_connected_components
from footfall.operators.joins import lookup, with_group_totals
from footfall.sources.scratch import materialize

# A tile is two blocks. Long texts count as multiple documents to bound the block size in bytes.
BLOCK_DOCS = 256
DOCUMENT_BYTES = 8192

_TILE_SCHEMA = (
    "tile long, side long, label long, doc_id long, n_shingles long, registers binary"
)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.StringArray) -> pa.StructArray:
        return sketch(texts, config.shingle_words)

    sketch_udf = make_sliced_udf(
        sketch_texts, "n_shingles long, digest binary, registers binary"
    )
    weight = F.ceil(F.octet_length("text") / DOCUMENT_BYTES).alias("weight")
    return docs.select("doc_id", weight, sketch_udf("text").alias("sketch")).select(
        "doc_id", "weight", "sketch.*"
    )


def _build_neighbourhoods(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (`hood`, `doc_id`) rows where any two documents sharing a band share a `hood`.

    Each LSH bucket is labelled with its minimum id, then with the smallest label of any bucket
    containing that id. Two steps group a duplicate cluster without chaining across the corpus.
    """
    bands = config.banding[0]
    width = config.banding[1] * REGISTER_DTYPE.itemsize
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    ).select(
        "doc_id",
        F.xxhash64(
            "band", F.substring("registers", F.col("band") * width + 1, width)
        ).alias("key"),
    )
    buckets = (
        banded.groupBy("key")
        .agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
        .filter(F.col("lowest") < F.col("highest"))
    )
    members = materialize(
        lookup(banded, buckets, ["key"]).select("lowest", "doc_id").distinct()
    )
    neighbourhood_ids = (
        members.groupBy("doc_id").agg(F.min("lowest")).toDF("lowest", "hood")
    )
    return (
        lookup(members, neighbourhood_ids, ["lowest"])
        .select("hood", "doc_id")
        .distinct()
    )


def _tile_candidate_pairs(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    registers = (
        to_byte_buffer(tile["registers"])[0]
        .view(REGISTER_DTYPE)
        .reshape(-1, NUM_BUCKETS)
    )
    sides = tile["side"].to_numpy()
    labels = tile["label"].to_numpy()
    pair_mask = (sides[:, None] != sides) & (labels[:, None] != labels)
    return find_candidate_pairs(
        registers, tile["n_shingles"].to_numpy(), pair_mask, config
    )


def _find_tile_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the labels of near duplicates on different sides of a tile."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        if len(candidates := np.union1d(*_tile_candidate_pairs(tile, config))):
            yield tile.take(candidates)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        text_bytes = tile["text"].cast(pa.binary())
        get_shingles = cache(lambda row: config.shingles(text_bytes[row].as_py()))
        groups = labels = tile["label"].to_pylist()
        for left, right in zip(
            *(rows.tolist() for rows in _tile_candidate_pairs(tile, config))
        ):
            left_group = groups[left]
            right_group = groups[right]
            if left_group != right_group and config.links(
                get_shingles(left), get_shingles(right)
            ):
                low, high = sorted((left_group, right_group))
                groups = [low if group == high else group for group in groups]
        if edges := {
            (label, group) for label, group in zip(labels, groups) if label != group
        }:
            yield pa.record_batch(list(zip(*edges)), ["source", "target"])

    columns = [field.split()[0] for field in _TILE_SCHEMA.split(",")]
    candidate_docs = map_groups(
        tiles.select(columns), "tile", filter_candidates, _TILE_SCHEMA
    )
    candidates_with_text = candidate_docs.join(texts, "doc_id")
    return map_groups(
        candidates_with_text, "tile", verify_candidates, "source long, target long"
    )


def _assign_block(n_blocks: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_blocks)


def _build_random_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into `blocks` tiles, using two seeds so tiles overlap."""
    tiles = F.array(
        *(F.xxhash64("hood", _assign_block("blocks", seed)) for seed in (1, 2))
    )
    singleton_cols = {"side": F.col("doc_id"), "label": F.col("doc_id")}
    return members.withColumns(singleton_cols).withColumn(
        "tile", F.explode(F.array_distinct(tiles))
    )


def _build_remaining_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Build tiles covering all pairs in a neighbourhood, except within its largest component."""
    block_counts = (
        members.groupBy("hood", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hood")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("core"),
            F.ceil(F.max("weight") / block_docs).alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_docs).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    in_core = F.col("label") == F.col("core")
    n_outer = F.col("outer")
    n_partners = F.when(in_core, n_outer).otherwise(n_outer + F.col("inner"))
    side = F.when(F.col("block") == F.col("partner"), F.col("doc_id")).otherwise(
        F.col("block")
    )
    tile = F.xxhash64(
        "hood", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        lookup(members, block_counts, ["hood"])
        .withColumn(
            "block",
            F.when(in_core, n_outer + _assign_block("inner")).otherwise(
                _assign_block(n_outer)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns({"side": side, "tile": tile})
    )


def _min_connected_labels(edges: DataFrame) -> DataFrame:
    """Map each `label` in `edges` to the minimum label (`lowest`) in its connected component."""
    components = find_connected_components(edges)
    min_labels = with_group_totals(
        components, ["component"], F.min("node").alias("lowest")
    )
    return materialize(min_labels.select(F.col("node").alias("label"), "lowest"))


def _merged(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = lookup(df, label_mapping, ["label"], "left")
    return joined.withColumn("label", F.coalesce("lowest", "label")).drop("lowest")


def _iter_label_mappings(
    sketches: DataFrame,
    docs: DataFrame,
    known_edges: DataFrame,
    config: SimilarityConfig,
    block_docs: int,
) -> Iterator[DataFrame]:
    """Yield label mappings that, applied in order, map each id to the minimum id in its cluster.

    `known_edges` are included without a similarity check.
    """
    candidates = materialize(
        _build_neighbourhoods(sketches, config).join(sketches, "doc_id")
    )
    texts = materialize(
        docs.filter(F.col("text").isNotNull()).join(candidates, "doc_id", "left_semi")
    )
    n_blocks = F.ceil(F.sum("weight") / block_docs).alias("blocks")
    members = with_group_totals(candidates, ["hood"], n_blocks)
    edges = _find_tile_edges(_build_random_tiles(members), texts, config)
    yield (initial_mapping := _min_connected_labels(edges.union(known_edges)))

    oversized = candidates.groupBy("hood").agg(n_blocks).filter(F.col("blocks") > 1)
    if not oversized.isEmpty():
        relabelled = _merged(
            lookup(candidates, oversized, ["hood"]).withColumn(
                "label", F.col("doc_id")
            ),
            initial_mapping,
        )
        edges = materialize(
            _find_tile_edges(
                _build_remaining_tiles(relabelled, block_docs), texts, config
            )
        )
        if not edges.isEmpty():
            yield _min_connected_labels(edges)


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    counts = df.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    return materialize(counts.filter(F.col("count") > 1).select("doc_id"))


def _deduplicate_rows(
    df: DataFrame, duplicate_ids: DataFrame, content_col: str
) -> DataFrame:
    """Deduplicate on `doc_id` and `content_col`, comparing only the rows in `duplicate_ids`."""
    if duplicate_ids.isEmpty():
        return df
    same_id = df["doc_id"] == duplicate_ids["doc_id"]
    deduped = df.join(duplicate_ids, same_id, "left_semi").dropDuplicates(
        ["doc_id", content_col]
    )
    return df.join(duplicate_ids, same_id, "left_anti").union(deduped)


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept` per row.

    Texts are lowercased (A-Z) and split on ASCII whitespace. Null or blank texts match nothing.
    Rows with the same id form one node with the edges of all their texts, and duplicate input rows
    produce duplicate output rows. Rows with a null id are kept, with a null component. Other
    columns are ignored. `block_docs` controls the task size and does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(_compute_sketches(docs, config))
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    duplicate_digests = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
        .filter(F.col("lowest") < F.col("highest"))
    )
    exact_matches = materialize(
        lookup(sketches, duplicate_digests, ["digest"])
        .filter(F.col("doc_id") > F.col("lowest"))
        .select("doc_id", "digest", "lowest")
        .distinct()
    )
    canonical_ids = (
        exact_matches.groupBy("doc_id").agg(F.min("lowest")).toDF("label", "lowest")
    )
    duplicate_ids = _find_duplicate_ids(sketches)
    # An id with multiple texts can match several canonical documents, which connects them.
    known_edges = exact_matches.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", "lowest"
    )
    unique_sketches = (
        _deduplicate_rows(sketches.filter(is_eligible), duplicate_ids, "digest")
        .join(exact_matches, ["doc_id", "digest"], "left_anti")
        .drop("digest")
    )
    texts = _deduplicate_rows(docs, duplicate_ids, "text")

    groups = sketches.select("doc_id", "n_shingles", F.col("doc_id").alias("label"))
    for mapping in (
        canonical_ids,
        *_iter_label_mappings(unique_sketches, texts, known_edges, config, block_docs),
    ):
        groups = _merged(groups, mapping)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("label")).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", F.col("label").alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one id per cluster found by `near_duplicate_groups`, preserving all columns.

    Remaining rows with the same id and text are also deduplicated.
    """
    groups = near_duplicate_groups(docs, config)
    ids_to_drop = materialize(groups.filter(~F.col("kept")).select("doc_id").distinct())
    canonical_docs = docs.join(
        ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )
    return _deduplicate_rows(canonical_docs, _find_duplicate_ids(docs), "text")
