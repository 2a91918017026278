"""Test that the monthly ledger shuffles each table once and splits only hot keys."""

import re
from datetime import date
from decimal import Decimal

import pytest

from cuadra.analysis import ledger
from cuadra.analysis.duckdb_sql import MONTHLY_LEDGER
from cuadra.operators import spreading
from cuadra.operators.sketches import compute_key_stats
from tests.support import assert_matches_sql, to_multiset, create_df, get_executed_plan

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def get_shuffle_keys(df):
    final_plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    return sorted(
        re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", final_plan)
        )
    )


def test_shuffles_once_per_table_and_once_for_ledger_entries(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    shuffle_keys = get_shuffle_keys(ledger.run_monthly_ledger(spark, hostile_dir))
    assert shuffle_keys == [
        "id_bono",
        "id_bono",
        "nro_tarjeta, _salt",
        "nro_tarjeta, _salt",
        "numrun",
    ]


def test_hot_voucher_cardholder_and_patient_keys_are_preaggregated_by_month(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(ledger, "BUSY_ROWS", 1)
    monkeypatch.setattr(ledger, "PIECE_ROWS", 5)
    ledger_df = ledger.run_monthly_ledger(spark, hostile_dir)
    monthly_shuffle_keys = [
        keys for keys in get_shuffle_keys(ledger_df) if "month_start" in keys
    ]
    assert monthly_shuffle_keys == [
        "id_bono, month_start",
        "numrun, month_start",
        "numrun, month_start",
    ]
    assert_matches_sql(ledger_df, MONTHLY_LEDGER, hostile_dir)


@pytest.mark.parametrize(("rows_per_task", "busy_rows"), [(100, 100), (3, 100), (3, 1)])
def test_handles_null_keys_duplicate_rows_and_duplicate_ids(
    spark, monkeypatch, rows_per_task, busy_rows
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(ledger, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr(ledger, "PIECE_ROWS", 1)
    cards = [(1, 7), (2, 8), (2, 8), (3, None), (None, 7)]
    instalments = [
        (1, None, 1, MAY, 10),
        (1, None, 1, MAY, 10),
        (1, 5, 1, MAY, 10),
        (1, 5, 2, None, 1),
        (1, 5, 3, JUNE, None),
    ]
    instalments += [(card, 6, 1, JUNE, 3) for card in (2, 3, 4, None)]
    visits = [(1, 7, MAY, 100), (1, 7, MAY, 100), (2, 7, None, 9), (3, None, MAY, 9)]
    visits += [(None, 8, MAY, 1), (None, 9, MAY, 2)]
    payments = [
        (None, 1, JUNE),
        (None, 1, JUNE),
        (1, 1, JUNE),
        (1, 2, JUNE),
        (2, 3, JUNE),
        (3, None, JUNE),
        (4, 1, None),
    ]
    ledger_df = ledger.monthly_ledger(
        create_df(spark, "cuota", instalments),
        create_df(spark, "nro_tarjeta bigint, numrun bigint", cards),
        create_df(
            spark,
            "id_bono bigint, pac_run bigint, fecha_bono date, costo bigint",
            visits,
        ),
        create_df(
            spark,
            "pago",
            [
                (line, *row, Decimal("0.50"), None, None, MAY)
                for line, row in enumerate(payments)
            ],
        ),
    )
    assert to_multiset(ledger_df) == to_multiset(
        [
            (7, MAY, 20, 100, 0, 120),
            (7, JUNE, 0, 0, Decimal("1.50"), Decimal("118.50")),
            (8, JUNE, 6, 0, 0, 6),
            (9, MAY, 0, 2, 0, 2),
        ]
    )


def test_key_stats_count_all_rows_and_report_only_hot_keys(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert compute_key_stats(df, "key", 1_000) == (
        90_000,
        {-1: pytest.approx(30_000, abs=27)},
    )
    assert compute_key_stats(df.limit(0), "key", 1_000) == (0, {})
