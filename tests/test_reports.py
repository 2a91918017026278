"""Compare each report's columns, types, rows and row order with its reference SQL query."""

import pytest

from cuadra.reports import cards, clinic, debtors, payroll, rentals, retail
from cuadra.reports import duckdb_sql as sql
from tests.support import job_name

REPORTS = [
    (payroll.run_tax_rebate, sql.TAX_REBATE),
    (payroll.run_salary_adjustment, sql.SALARY_ADJUSTMENT),
    (retail.run_credit_status, sql.CREDIT_STATUS),
    (rentals.run_property_fees, sql.PROPERTY_FEES),
    (rentals.run_lease_tenure, sql.LEASE_TENURE),
    (rentals.run_rent_by_type, sql.RENT_BY_TYPE),
    (cards.run_recent_clients, sql.RECENT_CLIENTS),
    (cards.run_credit_increase, sql.CREDIT_INCREASE),
    (cards.run_card_transactions, sql.CARD_TRANSACTIONS),
    (debtors.run_debtor_analysis, sql.DEBTOR_ANALYSIS),
    (clinic.run_doctor_revenue, sql.DOCTOR_REVENUE),
    (clinic.run_unpaid_by_specialty, sql.UNPAID_BY_SPECIALTY),
    (clinic.run_patient_usage, sql.PATIENT_USAGE),
    (clinic.run_after_hours_costs, sql.AFTER_HOURS_COSTS),
    (clinic.run_doctor_raise, sql.DOCTOR_RAISE),
]


@pytest.mark.parametrize(("job", "expected"), REPORTS, ids=job_name)
def test_report_matches_sql(compare_on_all_extracts, job, expected):
    compare_on_all_extracts(job, expected)
