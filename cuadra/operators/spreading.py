"""Repartitioning by row count, to keep per-task memory bounded as tables grow.

Adaptive query execution coalesces partitions by compressed size, divides the cores among a union's branches, and never
exceeds `spark.sql.shuffle.partitions`. That can leave one task to hash or sort millions of narrow rows.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def total_rows(*dfs: DataFrame) -> int:
    """Count the rows of all the DataFrames in a single job that selects no columns."""
    return reduce(lambda acc, df: acc.union(df), (df.select() for df in dfs)).count()


def required_partition_count(size: int) -> int:
    """Return the minimum number of partitions needed for `size` rows."""
    return max(math.ceil(size / ROWS_PER_TASK), 1)


def repartition_if_large(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into enough partitions for up to `size` rows. Small inputs are returned unchanged.

    A later aggregation or window that includes the keys reuses this partitioning. There is no partial
    aggregation before this shuffle, so choose keys that aren't skewed.
    """
    if required_partition_count(size) == 1:
        return rows
    return rows.repartition(
        max(
            required_partition_count(size),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )
