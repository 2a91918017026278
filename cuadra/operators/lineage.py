"""Materialization of intermediate results in the shared directory, where they survive executor loss."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from cuadra.sources.folders import make_scratch_path, get_shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, preserving its partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    Unlike a checkpoint, a snapshot supports pruning and gives the optimizer accurate size statistics. Iterative
    algorithms need that: the size estimate of a checkpointed self-join is squared on every iteration.
    """
    path = make_scratch_path(rows.sparkSession, "snapshot")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metric(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Return the observed DataFrame and a function that gets the aggregate's value after the rows are written."""
    observation = Observation()
    return (
        rows.observe(observation, aggregate.alias("value")),
        lambda: observation.get["value"],
    )


def measured_snapshot(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Return a snapshot and an aggregate of its rows, computed during the write to avoid a second job."""
    observed_df, get_metric = observe_metric(rows, aggregate)
    return snapshot(observed_df), get_metric()
