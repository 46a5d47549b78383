"""Absorbing Markov chains with large state spaces.

Only the diagonal and one column of the inverse of I - Q are needed. That inverse is dense, so it
is never materialised. The states are partitioned into blocks, and each task solves for its block's
columns with a sparse iterative solver over its own copy of the transitions.
"""

import math
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.shipping import ship_package

BLOCK_STATES = 256

# Each task holds all distinct transitions in memory, at about 100 bytes each, so they are capped.
MAX_TRANSITIONS = 20_000_000

_RESULT_SCHEMA = "state string, moves long, win_chance double, own_visits double"
_COLUMN_CELLS = 1 << 19
_MAX_SEARCH_DIRECTIONS = 4
_TOLERANCE = 1e-14


def _solve_orthomin(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system for each row of `rhs` using Orthomin (Vinsome, 1976).

    It converges whenever the matrix's symmetric part is positive definite. Unlike iterating the
    chain step by step, it is not slowed down by states that mostly transition to each other.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    threshold = _TOLERANCE * np.linalg.norm(rhs, axis=1, keepdims=True)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MAX_SEARCH_DIRECTIONS)

    def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a, b)[:, None]

    while (unconverged := rowwise_dot(residual, residual) > threshold**2).any():
        direction = residual * unconverged
        product = matvec(direction)
        for prev_direction, prev_product in history:
            projection = rowwise_dot(product, prev_product)
            direction -= projection * prev_direction
            product -= projection * prev_product
        norm = np.sqrt(rowwise_dot(product, product)) + ~unconverged
        history.append((direction := direction / norm, product := product / norm))
        step_size = rowwise_dot(residual, product)
        solution += step_size * direction
        residual -= step_size * product
    return solution


def _solve_block(moves: pa.Table) -> pa.Table:
    states = moves["source"].unique().sort()
    sources = pc.index_in(moves["source"], states).to_numpy()
    targets = pc.index_in(moves["target"], states).fill_null(-1).to_numpy()
    counts = moves["moves"].to_numpy()
    num_states = len(states)
    visits = np.bincount(sources, counts)
    conversions = np.bincount(sources, counts * moves["won"].to_numpy())

    # No state is entered more often than it is left, so this scaling gives positive definiteness.
    scale = np.sqrt(visits)
    order = np.argsort(sources, kind="stable")
    weights = (counts * (targets >= 0) / scale[sources] / scale[targets])[order]
    targets, row_offsets = targets[order], np.searchsorted(
        sources[order], np.arange(num_states)
    )

    def matvec(vectors: np.ndarray) -> np.ndarray:
        return vectors - np.add.reduceat(
            vectors.take(targets, axis=1) * weights, row_offsets, axis=1
        )

    state_ids = np.arange(
        moves["block"][0].as_py(), num_states, moves["blocks"][0].as_py()
    )
    diagonal = []
    for batch in np.array_split(
        state_ids, min(len(state_ids) * len(moves) // _COLUMN_CELLS + 1, len(state_ids))
    ):
        unit_vectors = (batch[:, None] == np.arange(num_states)).astype(float)
        diagonal += _solve_orthomin(matvec, unit_vectors)[
            np.arange(len(batch)), batch
        ].tolist()
    probabilities = _solve_orthomin(matvec, (conversions / scale)[None])[0] / scale
    columns = (
        states.take(state_ids),
        visits[state_ids].astype(np.int64),
        probabilities[state_ids],
        diagonal,
    )
    return pa.table(list(columns), ["state", "moves", "win_chance", "own_visits"])


def solve_chain(moves: DataFrame, block_size: int = BLOCK_STATES) -> DataFrame:
    """Solve an absorbing chain from transition counts (`moves` per `source`, `target` and `won`).

    The counts must come from complete observed paths. A null target ends the path, as a conversion
    if `won`. Returns one row per `state` with its observed transition count (`moves`), the
    conversion probability of a path starting there (`win_chance`), and that path's expected number
    of visits to the state, including the start (`own_visits`). The input is read twice.
    """
    num_transitions, num_states = moves.agg(
        F.count("*"), F.count_distinct("source")
    ).first()
    if num_transitions > MAX_TRANSITIONS:
        raise ValueError(
            f"a chain of {num_transitions} distinct moves is too large; merge its rare states"
        )
    ship_package(moves.sparkSession)
    num_blocks = max(math.ceil(num_states / block_size), 1)
    return (
        moves.withColumn("blocks", F.lit(num_blocks))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(_solve_block, _RESULT_SCHEMA)
    )
