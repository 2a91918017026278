"""Table-level data quality checks that find rule violations. Empty strings are treated as null throughout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import any_null
from cuadra.functions.text import empty_as_null
from cuadra.operators.joins import (
    anti_join,
    lookup_join,
    union_by_name,
    anti_join_aggregated,
)
from cuadra.operators.spreading import total_rows
from cuadra.schema.rules import ForeignKey, Rule, Unique


def nullify_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null in the given columns."""
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return (
        df.withColumns({name: empty_as_null(name) for name in string_columns})
        if string_columns
        else df
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Names must not contain commas."""
    joined_names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    # Avoid `array_compact`, which disables whole-stage codegen for the entire projection.
    return F.array_remove(F.split(joined_names, ","), "")


def find_missing_values(
    df: DataFrame, id_column: str, required: Sequence[str]
) -> DataFrame:
    """Return one (`row_id`, `column_name`) row per missing value, using a single scan."""
    missing_columns = true_condition_names(
        {column: F.isnull(column) for column in required}
    )
    return nullify_empty_strings(df, required).select(
        F.col(id_column).alias("row_id"),
        F.explode(missing_columns).alias("column_name"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `row_count` and any extra aggregates per combination of `columns`, skipping those with a null."""
    non_null_df = nullify_empty_strings(df, columns).dropna(subset=list(columns))
    return non_null_df.groupBy(*columns).agg(
        F.count("*").alias("row_count"), *extra_aggs
    )


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the `value_counts` of combinations that occur in more than one row."""
    return value_counts(df, columns, *extra_aggs).filter(F.col("row_count") > 1)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of a candidate primary key that contain a null or are duplicated.

    `row_count` is the number of rows with that key and `versions` the number of distinct ones. `problem`
    is `null_key`, `conflict` (the rows differ) or `copies` (exact duplicates).
    """
    key_counts_df = (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
    )
    violation_type = (
        F.when(any_null(key), "null_key")
        .when(F.col("versions") > 1, "conflict")
        .when(F.col("row_count") > 1, "copies")
    )
    return key_counts_df.withColumn("problem", violation_type).dropna(
        subset=["problem"]
    )


def select_parent_keys(rule: ForeignKey, parent_df: DataFrame) -> DataFrame:
    """Select the parent's key columns, renamed to match the child's foreign key columns."""
    return parent_df.select(*rule.parent_columns).toDF(*rule.columns)


def find_orphan_rows(
    child_df: DataFrame, rule: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows whose foreign key contains no nulls and matches no parent row."""
    non_null_df = nullify_empty_strings(child_df, rule.columns).dropna(
        subset=list(rule.columns)
    )
    return anti_join(non_null_df, select_parent_keys(rule, parent_df), rule.columns)


def find_missing_parents(
    child_df: DataFrame, rule: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return each foreign key value that has no parent row, with its `row_count`. Only counts are shuffled."""
    key_counts_df = value_counts(child_df, rule.columns)
    return anti_join_aggregated(
        key_counts_df,
        select_parent_keys(rule, parent_df),
        rule.columns,
        total_rows(child_df, parent_df),
    )


def find_violations(
    df: DataFrame, rule: Rule, parent_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows that violate a rule. For uniqueness rules, this includes every row with a duplicated value."""
    if isinstance(rule, ForeignKey):
        return find_orphan_rows(df, rule, parent_df)
    df = nullify_empty_strings(df, rule.columns)
    violation_dfs = []
    if (is_violation := rule.broken_by_row()) is not None:
        violation_dfs.append(df.filter(is_violation))
    if isinstance(rule, Unique):
        violation_dfs.append(
            lookup_join(
                df, find_duplicate_values(df, rule.columns), rule.columns, "left_semi"
            )
        )
    return union_by_name(violation_dfs)
