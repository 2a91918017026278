"""Joins that detect and salt hot keys, for rows too narrow to trigger adaptive query execution's skew handling."""

from pyspark.sql import DataFrame

from cuadra.operators.joins import Keys, lookup_join, salted_join
from cuadra.operators.sketches import find_frequent_values

# A key with more than this share of the rows is salted across all tasks.
HOT_SHARE = 0.005
# Up to this many rows, joining in a single task is faster than scanning for hot keys.
FEW_ROWS = 500_000


def is_small(size: int | None) -> bool:
    """Return whether the row count is known and small enough that skew can't slow down a join."""
    return size is not None and size <= FEW_ROWS


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "left",
    size: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join of distinct rows, salting null and hot values of the first join key.

    Hot keys are detected in one scan of `rows`, or of a `source` that has the same keys and is cheaper to read.
    `size` is an optional upper bound on the row count; if it is small, the scan and the salting are skipped.
    """
    if is_small(size):
        return lookup_join(rows, lookup_df, keys, how)
    hot_keys = find_frequent_values(
        rows if source is None else source,
        keys if isinstance(keys, str) else keys[0],
        HOT_SHARE,
    )
    return salted_join(rows, lookup_df, keys, hot_keys, how)
