"""Validate a batch against a table's declared types and rules, and find the rejected rows.

Rejected rows keep their original input values. The `broken` column lists, in this order:

- the names of any errors flagged with `flag_invalid_rows`;
- the name of each column whose value can't be coerced to its type;
- the name of each violated rule: row-level rules first, then cross-row rules;
- `rejected_parent(rule)` instead of the rule name, if the parent was submitted but also rejected.

A batch is validated as a set. Among valid rows that share a unique key, a stored row takes precedence,
then the row with the lowest line number. A row rejected by one unique rule reserves no key under another.
A row may reference any row in its own batch, and rejections cascade from parent to child: `cause` is
then the line number of the nearest ancestor that has an error of its own.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import any_null
from cuadra.operators.hierarchy import find_roots
from cuadra.operators.joins import lookup_join, prefilter_by_batch_keys, union_by_name
from cuadra.operators.lineage import measured_snapshot, snapshot
from cuadra.operators.skew import skew_aware_join
from cuadra.schema.fields import can_fail_coercion, coerce_columns, has_value
from cuadra.schema.rules import ForeignKey, Unique
from cuadra.schema.tables import SchemaError, TableSpec

VIOLATIONS_COLUMN = "broken"
CAUSE_COLUMN = "cause"

_KNOWN_ERROR_PREFIX = "_fault_"
_LINE = "_line"
_RAW_INPUT = "_offered"
# Accumulated error names, each prefixed with a comma. Unlike an array, an empty string adds no overhead to valid rows.
_ERRORS = "_faults"


@dataclass(frozen=True)
class Batch:
    """Input rows for a table, matched to its columns by name. Missing and extra columns are allowed.

    `line` names an integer column that is non-null and unique within the batch and defines the row order.
    """

    rows: DataFrame
    line: str


def flag_invalid_rows(df: DataFrame, error_name: str, condition: Column) -> DataFrame:
    """Flag rows that are already known to be invalid. The flag is carried into quarantine."""
    return df.withColumn(f"{_KNOWN_ERROR_PREFIX}{error_name}", condition)


def rejected_parent(rule_name: str) -> str:
    """Return the violation name used when a foreign key references a rejected row."""
    return f"{rule_name}:rejected"


def breaks(*names: str) -> Column:
    """Return whether a rejected row's `broken` column contains any of the given names."""
    return F.arrays_overlap(VIOLATIONS_COLUMN, F.lit(list(names)).cast("array<string>"))


def format_violations() -> Column:
    """Format a rejected row's `broken` column as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(VIOLATIONS_COLUMN), ",")


def find_rejected_rows(
    spec: TableSpec,
    batch: Batch,
    batch_size: int,
    stored_df: DataFrame,
    parent_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the batch rows that fail validation against a table that already contains `stored_df`.

    `batch_size` is the batch's row count. `parent_dfs` maps each other referenced table to its rows.
    If a parent has a `broken` column, rows where it is non-null count as rejected. Stored and parent
    rows are filtered to the batch's keys before any shuffle, so a small batch stays cheap regardless
    of table size.
    """
    self_references = [
        rule for rule in spec.rules_of(ForeignKey) if rule.parent == spec.name
    ]
    if len(self_references) > 1:
        raise SchemaError(
            f"table {spec.name} refers to itself more than once, which a load can't check"
        )

    df = batch_df = _check_row_rules(spec, batch)

    def prefilter(table_df: DataFrame, rule: ForeignKey | Unique) -> DataFrame:
        key_columns = (
            rule.parent_columns if isinstance(rule, ForeignKey) else rule.columns
        )
        return prefilter_by_batch_keys(
            table_df,
            batch_df.select(*rule.columns).toDF(*key_columns),
            key_columns,
            batch_size,
        )

    for rule in spec.rules_of(ForeignKey):
        if rule not in self_references:
            lookup_df = _build_parent_lookup(
                rule, prefilter(parent_dfs[rule.parent], rule)
            )
            df = _check_foreign_key(
                skew_aware_join(
                    df, lookup_df, rule.columns, size=batch_size, source=batch_df
                ),
                rule,
            )
    # Only keys that exclude the line column can have duplicates within the batch. Check those keys last.
    in_batch_rules = [
        rule for rule in spec.rules_of(Unique) if batch.line not in rule.columns
    ]
    for rule in sorted(spec.rules_of(Unique), key=lambda rule: rule in in_batch_rules):
        df = _check_unique_rule(
            df, rule, prefilter(stored_df, rule), within_batch=in_batch_rules == [rule]
        )
    if len(in_batch_rules) > 1:
        df = _check_unique_rules_in_order(df, in_batch_rules)
    for rule in self_references:
        df = _cascade_rejections(df, rule, prefilter(stored_df, rule), batch_size)
    violations = F.split(F.substr(_ERRORS, F.lit(2)), ",").alias(VIOLATIONS_COLUMN)
    return df.filter(~_is_valid()).select(
        f"{_RAW_INPUT}.*", violations, *([CAUSE_COLUMN] if self_references else [])
    )


def _is_valid() -> Column:
    return F.col(_ERRORS) == ""


def _error_labels(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, f",{name}") for name, condition in conditions.items()]


def _add_errors(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    return (
        df.withColumn(_ERRORS, F.concat_ws("", _ERRORS, *_error_labels(conditions)))
        if conditions
        else df
    )


def _check_row_rules(spec: TableSpec, batch: Batch) -> DataFrame:
    """Coerce the columns that can fail coercion or are used by a rule, then apply the row-level rules."""
    fallible_columns = [
        column.name for column in spec.fields if can_fail_coercion(batch.rows, column)
    ]
    needed_columns = {
        *fallible_columns,
        *(name for rule in spec.rules for name in rule.columns),
    }
    needed_columns.update(
        name for rule in spec.rules_of(ForeignKey) for name in rule.parent_columns
    )
    flag_columns = [
        name for name in batch.rows.columns if name.startswith(_KNOWN_ERROR_PREFIX)
    ]
    df = batch.rows.select(
        *coerce_columns(
            batch.rows,
            [column for column in spec.fields if column.name in needed_columns],
        ),
        F.col(batch.line).cast("bigint").alias(_LINE),
        F.struct("*").alias(_RAW_INPUT),
        F.concat_ws(
            "",
            *_error_labels(
                {
                    name.removeprefix(_KNOWN_ERROR_PREFIX): F.col(name)
                    for name in flag_columns
                }
            ),
        ).alias(_ERRORS),
    )
    df = _add_errors(
        df,
        {
            name: has_value(F.col(_RAW_INPUT)[name]) & F.isnull(name)
            for name in fallible_columns
        },
    )
    conditions = {rule.name: rule.broken_by_row() for rule in spec.rules}
    return _add_errors(
        df,
        {
            name: condition
            for name, condition in conditions.items()
            if condition is not None
        },
    )


def _build_parent_lookup(rule: ForeignKey, parent_df: DataFrame) -> DataFrame:
    """Return the distinct parent keys, renamed to the foreign key columns, and whether each has a stored row."""
    is_stored = (
        F.isnull(VIOLATIONS_COLUMN)
        if VIOLATIONS_COLUMN in parent_df.columns
        else F.lit(True)
    )
    return (
        parent_df.groupBy(*rule.parent_columns)
        .agg(F.bool_or(is_stored))
        .toDF(*rule.columns, "_stored")
    )


def _check_foreign_key(joined_df: DataFrame, rule: ForeignKey) -> DataFrame:
    """Check a foreign key on rows already joined with the result of `_build_parent_lookup`."""
    conditions = {
        rule.name: ~any_null(rule.columns) & F.isnull("_stored"),
        rejected_parent(rule.name): ~F.col("_stored"),
    }
    return _add_errors(joined_df, conditions).drop("_stored")


def _check_unique_rule(
    df: DataFrame, rule: Unique, stored_df: DataFrame, within_batch: bool
) -> DataFrame:
    """Check a unique rule. Only duplicate keys are joined back, and there are usually few of them."""
    key_columns = rule.columns
    keys_df = stored_df.select(
        *key_columns,
        F.lit(True).alias("_stored"),
        F.lit(None).cast("bigint").alias(_LINE),
    )
    if within_batch:
        keys_df = union_by_name(
            [keys_df, df.filter(_is_valid()).select(*key_columns, _LINE)]
        )
    key_stats_df = keys_df.groupBy(*key_columns).agg(
        F.bool_or("_stored").alias("_stored"),
        F.min(_LINE).alias("_first"),
        F.count("*").alias("_claims"),
    )
    joined_df = lookup_join(
        df,
        key_stats_df.filter("_claims > 1") if within_batch else key_stats_df,
        key_columns,
    )
    is_duplicate = _is_valid() & (F.col("_stored") | (F.col("_first") < F.col(_LINE)))
    return _add_errors(joined_df, {rule.name: is_duplicate}).drop(
        "_stored", "_first", "_claims"
    )


def _check_unique_rules_in_order(df: DataFrame, rules: Sequence[Unique]) -> DataFrame:
    """Check several unique rules within the batch, with the same result as inserting its rows one by one.

    Each iteration accepts the pending rows that come first for all their keys, and rejects those that
    share a key with them. The number of iterations is the length of the longest chain of dependent rows.
    """
    key_columns = list(dict.fromkeys(name for rule in rules for name in rule.columns))
    pending_df, pending_count = measured_snapshot(
        df.filter(_is_valid()).select(*key_columns, _LINE, _ERRORS), F.count("*")
    )
    rejected_dfs = [pending_df.select(_LINE, _ERRORS).limit(0)]
    while pending_count:
        checked_df, earliest_df = pending_df, pending_df
        for rule in rules:
            later_rows_df = _check_unique_rule(
                pending_df, rule, pending_df.limit(0), within_batch=True
            ).filter(~_is_valid())
            earliest_df = earliest_df.join(
                later_rows_df.select(_LINE), _LINE, "left_anti"
            )
        accepted_df = snapshot(earliest_df)
        for rule in rules:
            checked_df = _check_unique_rule(
                checked_df, rule, accepted_df, within_batch=False
            )
        checked_df, pending_count = measured_snapshot(
            checked_df.join(accepted_df, _LINE, "left_anti"), F.count_if(_is_valid())
        )
        rejected_dfs.append(checked_df.filter(~_is_valid()).select(_LINE, _ERRORS))
        pending_df = checked_df.filter(_is_valid())
    duplicates_df = union_by_name(rejected_dfs).toDF(_LINE, "_repeat")
    return (
        df.join(duplicates_df, _LINE, "left")
        .withColumn(_ERRORS, F.coalesce("_repeat", _ERRORS))
        .drop("_repeat")
    )


def _cascade_rejections(
    df: DataFrame, rule: ForeignKey, stored_df: DataFrame, batch_size: int
) -> DataFrame:
    """Check a self-referencing foreign key, and return only the invalid rows and their descendants."""
    links_df = snapshot(_links(df, rule, stored_df, batch_size))
    roots_df = (
        find_roots(links_df)
        .filter("NOT endless")
        .select("node", "top")
        .toDF(_LINE, CAUSE_COLUMN)
    )
    invalid_df = links_df.filter(~_is_valid()).select(
        F.col("node").alias(CAUSE_COLUMN), _ERRORS
    )
    errors = F.when(F.col(CAUSE_COLUMN) == F.col(_LINE), F.col(_ERRORS)).otherwise(
        f",{rejected_parent(rule.name)}"
    )
    rejected_df = skew_aware_join(
        roots_df, invalid_df, CAUSE_COLUMN, "inner", batch_size
    )
    return df.drop(_ERRORS).join(rejected_df.withColumn(_ERRORS, errors), _LINE)


def _links(
    df: DataFrame, rule: ForeignKey, stored_df: DataFrame, batch_size: int
) -> DataFrame:
    """Return each row's line, parent line and errors. Invalid rows get no parent, so traversal stops at them."""
    key_columns = rule.parent_columns
    # Resolve each reference to the stored row with that key, then the valid batch row, then the earliest one.
    candidates_df = union_by_name(
        [
            stored_df.select(*key_columns, F.lit(0).alias("_rank")),
            df.select(
                *key_columns, F.when(_is_valid(), 1).otherwise(2).alias("_rank"), _LINE
            ),
        ]
    )
    targets_df = (
        candidates_df.groupBy(*key_columns)
        .agg(F.min(F.struct("_rank", _LINE)))
        .toDF(*rule.columns, "_target")
    )
    is_orphan = ~any_null(rule.columns) & F.isnull("_target")
    linked_df = _add_errors(
        skew_aware_join(df, targets_df, rule.columns, size=batch_size),
        {rule.name: is_orphan},
    )
    return linked_df.select(
        _LINE, F.when(_is_valid(), F.col("_target")[_LINE]), _ERRORS
    ).toDF("node", "parent", _ERRORS)
