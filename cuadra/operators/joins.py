"""Joins that tolerate data skew, where one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition across many tasks, but only if both inputs of
the join come directly from a shuffle and nothing downstream relies on its partitioning. That fails for
the most common plans: a lookup that was just aggregated on the key, or a grouping on the key
after the join. These helpers restore skew handling. A side is broadcast only after a size check, by
Spark or by `prefilter_by_batch_keys`, and is shuffled otherwise.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.numbers import zero_if_null
from cuadra.operators.spreading import repartition_if_large, required_partition_count

Keys = str | Sequence[str]

MAX_BROADCAST_KEYS = 2_000_000


def _as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join whose skewed partitions AQE can split.

    Null keys are dropped from the lookup, so a null-safe comparison matches the same rows as plain
    equality. Spark partitions a null-safe join on derived expressions, so the join shares no
    partitioning with an aggregation before or after it.
    """
    key_aliases = {key: f"_lookup_{key}" for key in _as_key_list(keys)}
    lookup_df = lookup_df.dropna(subset=list(key_aliases)).withColumnsRenamed(
        key_aliases
    )
    condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(lookup_df, condition, how).drop(*key_aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting rows whose first join key is in `hot_keys` across all tasks.

    AQE detects skew by compressed size, so it can leave millions of narrow rows in one task. Use salting
    instead when each row is expensive to process. The salt is a hash of the row, deterministic across
    retries, so the input must be deduplicated. Rows with a null key match nothing and are always salted.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_key = F.col(_as_key_list(keys)[0])
    is_hot = first_key.isin(list(hot_keys))
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.when(
        first_key.isNull() | is_hot, F.pmod(F.hash(*hashable_cols), F.lit(num_salts))
    ).otherwise(0)
    salted_df = df.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*_as_key_list(keys), "_salt"], how).drop(
        "_salt"
    )


def repartitioned_join(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, size: int, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with enough partitions for `size`, an upper bound on either side's row count.

    Neither side may have a hot key, so aggregate first. Each task then hashes only its own partition of the lookup.
    """
    if required_partition_count(size) > 1:
        df = repartition_if_large(df, size, *_as_key_list(keys))
        lookup_df = repartition_if_large(lookup_df, size, *_as_key_list(keys)).hint(
            "shuffle_hash"
        )
    return df.join(lookup_df, _as_key_list(keys), how)


def semi_join(df: DataFrame, other_df: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key occurs in `other_df`. Its keys are deduplicated before any shuffle."""
    return lookup_join(
        df, other_df.select(_as_key_list(keys)).distinct(), keys, "left_semi"
    )


def prefilter_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, keys: Keys, batch_size: int
) -> DataFrame:
    """Prefilter a large table to a superset of the rows matching a batch's keys, ahead of a join or aggregation.

    The keys of a small batch are broadcast, so unmatched rows are dropped in the scan stage and
    never shuffled. If the batch is too large to broadcast, the table is returned unfiltered.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return history_df
    return history_df.join(
        F.broadcast(batch_df.select(_as_key_list(keys))),
        _as_key_list(keys),
        "left_semi",
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key doesn't occur in `other_df`, including those with a null in the key."""
    return lookup_join(
        df, other_df.select(_as_key_list(keys)).distinct(), keys, "left_anti"
    )


def anti_join_aggregated(
    aggregated_df: DataFrame, other_df: DataFrame, keys: Keys, size: int = 0
) -> DataFrame:
    """Return the rows of a DataFrame aggregated on `keys` whose key doesn't occur in `other_df`.

    `size` is an upper bound on either side's key count. Large inputs are repartitioned after aggregation, so that
    no task holds both aggregates and the join. Small inputs, or those without a `size`, need no further shuffle.

    Implemented as an outer join because Spark pushes an anti join below the aggregate when it expects
    to broadcast, and then shuffles the unaggregated rows if there turn out to be too many keys to broadcast.
    """
    other_keys = (
        other_df.select(_as_key_list(keys)).distinct().withColumn("_found", F.lit(True))
    )
    return (
        repartitioned_join(aggregated_df, other_keys, keys, size, "left")
        .filter(F.isnull("_found"))
        .drop("_found")
    )


def with_match_flag(
    df: DataFrame, other_df: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key occurs in `other_df`."""
    other_keys = (
        other_df.select(_as_key_list(keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, other_keys, keys).withColumn(flag_col, F.isnotnull(flag_col))


def with_totals(
    df: DataFrame, detail_df: DataFrame, keys: Keys, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates of `detail_df` to `df` (one row per key), with zero for keys that have no match."""
    totals_df = detail_df.groupBy(_as_key_list(keys)).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return df.join(totals_df, _as_key_list(keys), "left").withColumns(
        {name: zero_if_null(name) for name in aggregates}
    )


def set_difference(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in `other_df`, treating nulls as equal.

    Uses a single aggregation. `subtract` joins before it deduplicates, so a heavily duplicated row causes skew.
    """
    flagged = union_by_name(
        [df, other_df.select(df.columns).withColumn("_found", F.lit(True))]
    )
    return (
        flagged.groupBy(df.columns)
        .agg(F.max("_found").alias("_found"))
        .filter(F.isnull("_found"))
        .drop("_found")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
