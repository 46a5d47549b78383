"""Iterative graph algorithms implemented as repeated joins and aggregations.

Each checkpoints its state to the shared folder every few steps, which bounds both the plan size
and the recomputation needed after losing an executor.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.sources.scratch import cached, materialize

CHECKPOINT_INTERVAL = 7


def _relabel_edges(edges: DataFrame, leaders: DataFrame, endpoint: str) -> DataFrame:
    joined = lookup(edges, leaders.withColumnRenamed("node", endpoint), [endpoint])
    return joined.drop(endpoint).withColumnRenamed("leader", endpoint)


def _priority(node_col: str, seed: int) -> Column:
    node_hash = F.xxhash64(node_col, F.lit(seed)) if seed else F.lit(0)
    return F.struct(node_hash.alias("draw"), F.col(node_col).alias("node"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of undirected edges (`source`, `target`) with its `component`.

    The label is one of the component's nodes. Uses randomised contraction (Boegeholz, Brand and
    Todor, 2020): each node picks the lowest-hash node among itself and its neighbours as its
    leader, and the graph of leaders is contracted again. This takes a logarithmic number of passes
    even for a long chain, and each pass works on a smaller graph. The first pass uses the lowest
    node ID instead of the lowest hash, so a star centred on its lowest node needs only one pass.
    """
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    active_edges = materialize(edges.select(both_directions).distinct())
    leader_maps: list[DataFrame] = []
    while not leader_maps or not active_edges.isEmpty():
        min_priority = F.least(
            _priority("source", len(leader_maps)), _priority("target", len(leader_maps))
        )
        leaders = materialize(
            active_edges.groupBy(F.col("source").alias("node")).agg(
                F.min(min_priority)["node"].alias("leader")
            )
        )
        leader_maps.append(leaders)
        contracted = _relabel_edges(
            _relabel_edges(active_edges, leaders, "source"), leaders, "target"
        )
        active_edges = materialize(
            contracted.filter(F.col("source") != F.col("target")).distinct()
        )

    labels = leader_maps.pop().withColumnRenamed("leader", "component")
    for step, leaders in enumerate(reversed(leader_maps), start=1):
        joined = lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
        if step % CHECKPOINT_INTERVAL == 0:
            labels = materialize(labels)
    return labels


@contextmanager
def _partition_by_source(edges: DataFrame) -> Iterator[DataFrame]:
    """Repartition the edges by source and cache them, so that later steps shuffle only values."""
    with cached(
        edges.repartition("source").sortWithinPartitions("source")
    ) as cached_edges:
        cached_edges.count()
        yield cached_edges


def _run_propagation_steps(
    values: DataFrame, edges: DataFrame, inflow: DataFrame, num_steps: int
) -> DataFrame:
    for _ in range(num_steps):
        joined = edges.join(values.hint("merge"), F.col("source") == F.col("node"))
        contributions = inflow.union(
            joined.select("target", F.col("weight") * F.col("value"))
        )
        values = contributions.groupBy("node").agg(F.sum("value").alias("value"))
    return materialize(values)


def propagate(inflow: DataFrame, edges: DataFrame, num_steps: int) -> DataFrame:
    """Return each node's value after `num_steps` steps, adding its `inflow` at every step.

    `inflow` has rows (`node`, `value`). Between steps, all values propagate along the edges
    (`source`, `target`, `weight`) as a sparse matrix-vector product.
    """
    values = inflow.limit(0)
    with _partition_by_source(edges) as edges:
        for step in range(0, num_steps, CHECKPOINT_INTERVAL):
            values = _run_propagation_steps(
                values, edges, inflow, min(num_steps - step, CHECKPOINT_INTERVAL)
            )
    return values


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from edges (`source`, `target`, `weight`).

    Teleportation and dangling nodes contribute equally to every node, so they are tracked as one
    scalar, whose value affects only the scale of the scores. Iteration stops once the scores' L1
    distance from the fixed point is provably below `tolerance`.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    nodes = materialize(nodes.join(out_weights, "node", "left"))
    transitions = lookup(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("weight")
    )
    teleport_outflow = F.col("value") * F.when(F.col("total").isNull(), 1.0).otherwise(
        1 - damping
    )
    ranks = nodes.select("node", F.lit(1.0).alias("value"))
    teleport = 1 - damping
    contraction = damping**CHECKPOINT_INTERVAL
    with _partition_by_source(transitions) as transitions:
        while True:
            prev_ranks, inflow = ranks, nodes.select(
                "node", F.lit(teleport).alias("value")
            )
            ranks = _run_propagation_steps(
                prev_ranks, transitions, inflow, CHECKPOINT_INTERVAL
            )
            delta, total_rank, teleport = (
                ranks.join(prev_ranks.toDF("node", "before"), "node")
                .join(nodes, "node")
                .agg(
                    F.sum(F.abs(F.col("value") - F.col("before"))),
                    F.sum("value"),
                    F.avg(teleport_outflow),
                )
                .first()
            )
            if (
                not delta
                or 2 * delta * contraction / (1 - contraction) / total_rank <= tolerance
            ):
                return ranks.select(
                    "node", (F.col("value") / total_rank).alias("score")
                )
