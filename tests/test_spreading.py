"""Check that large tables are repartitioned by row count, regardless of `spark.sql.shuffle.partitions`, with unchanged results."""

import pytest

from cuadra.analysis import clinic, ledger
from cuadra.analysis import duckdb_sql as analysis_sql
from cuadra.audits import duckdb_sql as audit_sql
from cuadra.audits import integrity
from cuadra.operators import spreading
from cuadra.operators.checks import find_missing_parents
from cuadra.plans import card_tables
from cuadra.plans import duckdb_sql as plan_sql
from cuadra.schema.rules import ForeignKey
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    to_multiset,
    create_df,
    job_name,
    get_max_partition_rows,
    get_executed_plan,
    settings,
    count_shuffled_rows,
)

SINGLE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "1"}
PARENT_FOREIGN_KEY = ForeignKey("child.key", ("key",), "parent", ("id",))

SKEW_HANDLING_JOBS = [
    (card_tables.run_card_rebuild, plan_sql.CARD_REBUILD),
    (integrity.run_missing_parents, audit_sql.MISSING_PARENTS),
    (clinic.run_unpaid_voucher_ageing, analysis_sql.UNPAID_VOUCHER_AGEING),
    (ledger.run_monthly_ledger, analysis_sql.MONTHLY_LEDGER),
]


@pytest.mark.parametrize(("job", "expected"), SKEW_HANDLING_JOBS, ids=job_name)
def test_job_matches_sql_when_repartitioned(
    spark, hostile_dir, monkeypatch, job, expected
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    result_df = assert_scalable(job(spark, hostile_dir))
    assert "REPARTITION_BY_NUM" in get_executed_plan(result_df)
    assert_matches_sql(result_df, expected, hostile_dir)


def test_foreign_key_check_bounds_partition_size_for_large_child_table(spark):
    child_df = spark.range(1_200_000).selectExpr("id * 3 AS key")
    with settings(spark, SINGLE_PARTITION_SETTINGS):
        missing_parents_df = find_missing_parents(
            child_df, PARENT_FOREIGN_KEY, spark.range(30)
        )
        assert get_max_partition_rows(missing_parents_df) <= spreading.ROWS_PER_TASK
        assert missing_parents_df.count() == 1_199_990


def test_hot_foreign_keys_are_aggregated_before_repartitioning(spark):
    child_df = spark.range(1_200_000, numPartitions=4).selectExpr("id % 3 AS key")
    assert (
        count_shuffled_rows(
            find_missing_parents(child_df, PARENT_FOREIGN_KEY, spark.range(2))
        )
        < 100
    )


def test_large_ledger_has_bounded_partition_size(spark):
    instalments_df = spark.range(600_000).selectExpr(
        "id DIV 6 AS nro_tarjeta",
        "make_date(2024, 1 + id % 6, 5) AS fecha_venc_cuota",
        "100L AS valor_cuota",
    )
    cards_df = spark.range(100_000).selectExpr("id AS nro_tarjeta", "-id AS numrun")
    with settings(spark, SINGLE_PARTITION_SETTINGS):
        ledger_df = ledger.monthly_ledger(
            instalments_df,
            cards_df,
            create_df(spark, "bono_consulta", []),
            create_df(spark, "pago", []),
        )
        assert get_max_partition_rows(ledger_df) <= spreading.ROWS_PER_TASK
        assert to_multiset(ledger_df.groupBy("balance").count()) == to_multiset(
            [(100 * month, 100_000) for month in range(1, 7)]
        )


def test_large_ledger_shuffles_use_explicit_partition_counts(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(
        ledger.run_monthly_ledger(spark, hostile_dir)
    )
