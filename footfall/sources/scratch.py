"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import Location


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return (
        (Location(spark, _get_shared_root(spark)) / "footfall").new_folder(prefix).path
    )


def _write_and_reload(rows: DataFrame, directory: Location) -> DataFrame:
    rows.write.parquet(directory.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(directory.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics and allows column pruning in later scans. The files are
    deleted when the application exits.
    """
    scratch_dir = Location(rows.sparkSession, scratch_folder(rows.sparkSession, "step"))
    materialized_df = _write_and_reload(rows, scratch_dir)
    scratch_dir.remove_on_exit_if_own()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit. Use in long-running jobs."""
    scratch_dir = Location(rows.sparkSession, scratch_folder(rows.sparkSession, "step"))
    try:
        yield _write_and_reload(rows, scratch_dir)
    finally:
        scratch_dir.remove_if_own()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
