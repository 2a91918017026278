"""Distributed sorting, row numbering and running totals that never move a whole table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName
from cuadra.functions.numbers import zero_if_null
from cuadra.operators.joins import lookup_join
from cuadra.operators.lineage import checkpoint

RANGE_ID = "_range"

# `monotonically_increasing_id` stores the row index in its lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def sort_rows(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort the rows, breaking ties by input partition ID so that a hot sort key is spread across tasks.

    Unlike a random salt, the partition ID is deterministic across task retries.
    """
    return df.orderBy(*order_by, F.spark_partition_id())


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Like `sort_rows`, into a fixed number of partitions (default: `spark.sql.shuffle.partitions`).

    They hold about equally many rows. Left to itself, Spark would merge them by compressed size and
    so put the ranges of a much repeated row together again.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *order_by, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def with_range_id(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort the rows into balanced range partitions and add the partition ID as the `RANGE_ID` column.

    The range boundaries are sampled, so the result is checkpointed: every downstream reader sees the
    same ranges, even if tasks are retried.
    """
    return checkpoint(
        sort_rows(df, *order_by).withColumn(RANGE_ID, F.spark_partition_id())
    )


def count_and_number_rows(
    sorted_df: DataFrame, output_col: str
) -> tuple[int, DataFrame]:
    """Return the row count of a sorted DataFrame, and its rows numbered consecutively from 1 in that order.

    Each partition numbers its own rows, offset by the row counts of the preceding partitions. This
    needs no further shuffle, and only one count per partition is collected.
    """
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for partition in range(max(partition_sizes, default=-1) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(partition, 0))
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    local_index = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return offsets[-1], indexed_df.withColumn(
        output_col, F.get(offset_array, partition_id) + local_index + 1
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    has_copies: bool = False,
) -> DataFrame:
    """Sort the rows and number them consecutively from 1. Set `has_copies` if there may be duplicate rows."""
    return count_and_number_rows(
        (
            range_partition_and_sort(df, order_by)
            if has_copies
            else sort_rows(df, *order_by)
        ),
        output_col,
    )[1]


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], line_col: str = "nro_linea"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `line_col`, which must be unique and is dropped.

    Uses an aggregation, so hot keys don't cause skew.
    """
    value_cols = [name for name in df.columns if name not in (*key, line_col)]
    return df.groupBy(*key).agg(
        *(F.min_by(name, line_col).alias(name) for name in value_cols)
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `value_col` within each group. The `group_by` columns must not be null.

    A group of any size is split into sorted ranges. Each range computes its own running sum and adds the
    totals of the group's preceding ranges, so no window partition is larger than a range.
    """
    partitioned_df = with_range_id(df, *group_by, *order_by)
    range_keys = [*group_by, RANGE_ID]
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(value_col).alias(output_col))
        .withColumn(output_col, F.sum(output_col).over(preceding_ranges))
        .dropna(subset=[output_col])
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = zero_if_null(output_col) + zero_if_null(
        F.sum(value_col).over(running_window)
    )
    return (
        lookup_join(partitioned_df, offsets_df, range_keys)
        .withColumn(output_col, running_total)
        .drop(RANGE_ID)
    )
