"""Handing Spark's rows to array code in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.shipping import ship_package

# Array code needs some tens of bytes per byte of text, and runs best within the CPU's caches.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the code, and bound Arrow batches by bytes unless the session's owner has done so."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(8 * SLICE_BYTES))


def _equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(values)])
    )


def slice_by_size(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut strings or lists into stretches of about `size` bytes or items. No value is split."""
    length = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return _equal_value_slices(
        np.cumsum(length(column).fill_null(0).to_numpy(), dtype=np.int64) // size
    )


def make_sliced_udf(
    compute: Callable[..., pa.Array], returns: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that applies `compute` to slices of its arguments, cut by the first."""
    prepare_workers(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        parts = slice_by_size(columns[0], size)
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, returns)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    returns: StructType | str,
) -> DataFrame:
    """Replace the batches of each partition by those that `compute` makes of them."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(compute, returns)


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Shuffle by an integer `key` that is never null, and stream each group through `compute`.

    Unlike `applyInArrow`, this moves many small groups in one Arrow batch.
    """

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (batch[key][run.start].as_py(), batch[run])
            for batch in batches
            if len(batch)
            for run in _equal_value_slices(batch[key].to_numpy())
        )
        for _, group in groupby(parts, itemgetter(0)):
            yield from compute(part for _, part in group)

    by_group.__name__ = compute.__name__
    return map_batches(
        rows.repartition(key).sortWithinPartitions(key), by_group, returns
    )
