"""Bounded-memory summaries: approximate distinct counts, column profiles and hot key detection."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName
from cuadra.functions.numbers import sum_or_zero
from cuadra.operators.checks import nullify_empty_strings

# 2^14 registers take at most 16 KB and have a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14
TASKS_PER_MERGE = 1000
# With this many counters, the error in a key's estimated row count is below 0.03% of the table's row count.
NUM_KEY_COUNTERS = 10_000


class KeyStats(NamedTuple):
    """A table's exact row count (`rows`) and the estimated row count of each hot key (`busy`)."""

    rows: int
    busy: dict


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch that `hll_union_agg` can merge."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact `row_count` and `missing` count, and estimated `distinct_values`, per `column_name`.

    All columns are profiled in one scan, and only sketches are shuffled. They are merged in two stages,
    so that no task receives the sketches of every input task. Empty strings count as missing.
    """
    partial_aggs = (
        F.struct(
            F.count(name).alias("filled"), distinct_sketch(name).alias("sketch")
        ).alias(name)
        for name in df.columns
    )
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero(F.col(name).filled).alias("filled"),
            F.hll_sketch_estimate(F.hll_union_agg(F.col(name).sketch)).alias(
                "estimate"
            ),
        )
        for name in df.columns
    )
    return (
        nullify_empty_strings(df, df.columns)
        .withColumn("_tasks", F.floor(F.spark_partition_id() / TASKS_PER_MERGE))
        .groupBy("_tasks")
        .agg(F.count("*").alias("_rows"), *partial_aggs)
        .agg(
            sum_or_zero("_rows").alias("row_count"),
            F.array(*profiles).alias("profiles"),
        )
        .select("row_count", F.inline("profiles"))
        .select(
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("missing"),
            F.least("estimate", "filled").alias("distinct_values"),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float = 0.02) -> list:
    """Return the values that make up more than `min_share` of a column's non-null values, with possible false positives.

    Returns at most 1 / min_share values, using one scan with that many counters per task (Misra and Gries, 1982).
    """
    return df.select(column).dropna().stat.freqItems([column], min_share).first()[0]


def compute_key_stats(df: DataFrame, column: str, hot_threshold: int) -> KeyStats:
    """Count the rows and find the non-null keys with more than about `hot_threshold` rows, in one column scan."""
    top_k = F.call_function(
        "approx_top_k", F.col(column), F.lit(NUM_KEY_COUNTERS), F.lit(NUM_KEY_COUNTERS)
    )
    hot_keys = F.filter(
        top_k,
        lambda entry: F.isnotnull(entry["item"]) & (entry["count"] > hot_threshold),
    )
    row_count, hot_key_counts = df.agg(F.count("*"), hot_keys).first()
    return KeyStats(row_count, dict(hot_key_counts))


def find_hot_keys(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each `key_value` that makes up at least `min_share` of a column's non-null values (`total_rows`).

    One scan finds candidates and a second counts their `key_rows` exactly. Only candidate keys are
    shuffled, regardless of the column's cardinality.
    """
    values = df.select(F.col(column).alias("key_value")).dropna()
    is_candidate = F.col("key_value").isin(
        find_frequent_values(df, column, min_share / 2)
    )
    counts = values.groupBy(
        F.when(is_candidate, F.col("key_value")).alias("key_value")
    ).count()
    summary = counts.agg(
        F.collect_list(F.struct("key_value", F.col("count").alias("key_rows"))).alias(
            "candidates"
        ),
        F.sum("count").alias("total_rows"),
    )
    is_hot = F.isnotnull("key_value") & (
        F.col("key_rows") / F.col("total_rows") >= min_share
    )
    return summary.select(F.inline("candidates"), "total_rows").filter(is_hot)
