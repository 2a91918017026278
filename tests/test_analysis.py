"""Test exact analyses against their reference SQL, and approximate analyses against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cuadra.analysis import cards, clinic, ledger, pharmacy, workshop
from cuadra.analysis import duckdb_sql as sql
from tests.support import connect_duckdb, job_name

ANALYSES = [
    (cards.run_debtor_exposure, sql.DEBTOR_EXPOSURE),
    (clinic.run_voucher_settlement, sql.VOUCHER_SETTLEMENT),
    (clinic.run_unpaid_voucher_ageing, sql.UNPAID_VOUCHER_AGEING),
    (clinic.run_lapsed_patients, sql.LAPSED_PATIENTS),
    (ledger.run_monthly_ledger, sql.MONTHLY_LEDGER),
    (workshop.run_turnaround, sql.TURNAROUND),
    (workshop.run_team_payroll, sql.TEAM_PAYROLL),
    (pharmacy.run_stock_cover, sql.STOCK_COVER),
    (pharmacy.run_treatment_episodes, sql.TREATMENT_EPISODES),
]


@pytest.mark.parametrize(("job", "expected"), ANALYSES, ids=job_name)
def test_analysis_matches_sql(compare_on_all_extracts, job, expected):
    compare_on_all_extracts(job, expected)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_branch = dict(
        connect_duckdb(data_dir).sql(sql.SORTED_AMOUNTS_BY_BRANCH).fetchall()
    )
    estimates = cards.run_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts_by_branch)
    for row in estimates:
        amounts = amounts_by_branch[row.id_sucursal]
        assert row.purchases == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in cards.QUANTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts)
            assert bisect_right(amounts, row[name]) >= (quantile - 0.005) * len(amounts)


def test_patient_estimates_are_within_tolerance_and_sketches_are_small(
    spark, data_dir, warehouse
):
    exact_counts = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir)
        .sql(sql.EXACT_PATIENTS_BY_SPECIALTY)
        .fetchall()
    }
    estimates = clinic.run_patients_by_specialty(
        spark, data_dir, warehouse.root
    ).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        voucher_rows, patients = exact_counts[row.esp_id, row.period]
        assert row.voucher_rows == voucher_rows
        assert abs(row.patients - patients) <= max(2, 0.05 * patients)
    assert all(
        len(row.sketch) < 17_000
        for row in warehouse.read(clinic.PATIENT_SKETCH_TABLE).collect()
    )
