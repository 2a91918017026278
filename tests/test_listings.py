"""Test each listing against the reference SQL query of the same name, and against hand-computed boundary cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cuadra.jobs import find_jobs
from cuadra.listings import duckdb_sql as sql
from tests.support import to_multiset, connect_duckdb, write_extracts

LISTINGS = find_jobs(["listings"])

# These people, cards and payments are synthetic.
EXAMPLE_TABLES = {
    "tarjeta": [
        (1, 7, date(2024, 1, 1), 500_000),
        (2, 7, date(2025, 1, 1), 500_001),
        (3, None, None, -4_321),
    ],
    "transaccion": [
        (1, 1, datetime(2024, 2, 29), 300_000, 1_000, None, None),
        (2, 1, datetime(2024, 1, 30), 300_001, 1, None, None),
        (3, 2, datetime(2024, 5, 3), -10, 0, None, None),
        (4, None, datetime(2024, 5, 3), None, 10**15, None, None),
    ],
    "bono_consulta": [
        (1, 7, 5, 1, date(2024, 12, 31), "17:15", 100, None),
        (2, 7, 5, 1, date(2025, 1, 1), "17:16", None, None),
        (3, 8, 5, 1, date(2025, 1, 2), "", 0, None),
    ],
    "pago": [
        (1, 1, 1, date(2024, 12, 31), Decimal("2450000.00"), None, 1, None),
        (2, 2, 1, date(2025, 1, 1), Decimal("-0.50"), None, 1, None),
        (3, 3, 2, None, Decimal(0), None, None, None),
        (4, 4, None, None, None, None, None, None),
    ],
}
EXPECTED_RESULTS = {
    "payoff_dates": [
        (1, date(2107, 6, 30)),
        (2, date(2024, 2, 29)),
        (3, None),
        (4, None),
    ],
    "receipt_amounts": [
        (1, "  2450000,00"),
        (2, "       -0,50"),
        (3, "        0,00"),
        (4, None),
    ],
    "cash_journal": [
        ("charge", 1, date(2024, 12, 31), 100),
        ("charge", 2, date(2025, 1, 1), None),
        ("charge", 3, date(2025, 1, 2), 0),
        ("payment", 1, date(2024, 12, 31), 2_450_000),
        ("reversal", 1, date(2025, 1, 1), Decimal("0.50")),
        ("payment", 2, None, 0),
        ("payment", None, None, None),
    ],
    "takings_by_bank": [(1, Decimal("2449999.50")), (None, 0)],
    "takings_by_year": [
        (date(2024, 1, 1), 2_450_000),
        (date(2025, 1, 1), Decimal("-0.50")),
        (None, 0),
    ],
    "cards_requested_last_year": EXAMPLE_TABLES["tarjeta"][:1],
    "cards_by_limit": EXAMPLE_TABLES["tarjeta"][:1],
    "cards_above_mean_limit": EXAMPLE_TABLES["tarjeta"][:2],
    "cards_with_refunds": EXAMPLE_TABLES["tarjeta"][1:2],
    "unused_cards": EXAMPLE_TABLES["tarjeta"][2:],
    "printed_limits": [
        (1, "    $500.000", "    $500,000"),
        (2, "    $500.001", "    $500,001"),
        (3, "     -$4.321", "     -$4,321"),
    ],
    "holders_by_card_count": [(2, 1)],
    "card_spending": [(1, 2, 600_001), (2, 1, -10), (3, 0, 0)],
    "purchases_by_tier": [
        (Decimal("1.05"), 1, 300_000),
        (Decimal("1.07"), 1, 300_001),
        (None, 2, -10),
    ],
    "after_hours_visits": [(2, 5, date(2025, 1, 1), "17:16")],
    "doctor_workload": [(5, 1, 2024, 1), (5, 1, 2025, 2)],
    "voucher_completeness": [(1, 3, 3, 2, 2)],
    "patients_per_doctor": [(5, 2, 3)],
    "doctor_activity": [(5, date(2025, 1, 2), "active")],
    "new_patients": [(8,)],
}


@pytest.mark.parametrize("name", LISTINGS)
def test_listing_matches_sql(compare_on_all_extracts, name):
    compare_on_all_extracts(LISTINGS[name], getattr(sql, name.upper()))


def test_every_reference_query_returns_rows_on_sample_data(sample_dir):
    connection = connect_duckdb(sample_dir)
    assert [
        name
        for name in LISTINGS
        if not connection.sql(getattr(sql, name.upper())).fetchall()
    ] == []


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_listing_returns_expected_rows(spark, tmp_path, name):
    assert to_multiset(
        LISTINGS[name](spark, write_extracts(tmp_path, **EXAMPLE_TABLES))
    ) == to_multiset(EXPECTED_RESULTS[name])
