"""Compare the final output of each multi-step job with its reference SQL query."""

import pytest

from cuadra.operators import skew
from cuadra.plans import (
    card_analysis,
    card_tables,
    clinic_close,
    clinic_load,
    notices,
    order_costs,
    payments,
    prescription_records,
    register,
    rule_changes,
    staff,
    work_orders,
    workshop,
)
from cuadra.plans import duckdb_sql as sql
from tests.support import assert_matches_sql, job_name

PLANS = [
    (payments.run_payment_method_migration, sql.PAYMENT_METHOD_MIGRATION),
    (staff.run_staff_load, sql.STAFF_LOAD),
    (staff.run_staff_keys, sql.STAFF_KEYS),
    (clinic_load.run_clinic_load, sql.CLINIC_LOAD),
    (clinic_close.run_year_close, sql.YEAR_CLOSE),
    (clinic_close.run_revenue_backfill, sql.REVENUE_BACKFILL),
    (clinic_close.run_patient_totals, sql.PATIENT_TOTALS),
    (card_analysis.run_card_analysis_release, sql.CARD_ANALYSIS_RELEASE),
    (card_tables.run_holder_summary, sql.HOLDER_SUMMARY),
    (card_tables.run_bucketed_card_totals, sql.BUCKETED_CARD_TOTALS),
    (card_tables.run_clustered_amount_search, sql.CLUSTERED_AMOUNT_SEARCH),
    (card_tables.run_card_rebuild, sql.CARD_REBUILD),
    (notices.run_instalment_notices, sql.INSTALMENT_NOTICES),
    (register.run_register_export, sql.REGISTER_EXPORT),
    (register.run_address_search, sql.ADDRESS_SEARCH),
    (register.run_patient_list_widening, sql.PATIENT_LIST_SCHEMA_EVOLUTION),
    (work_orders.run_typed_order_lines, sql.TYPED_ORDER_LINES),
    (work_orders.run_current_orders, sql.CURRENT_ORDERS),
    (work_orders.run_vehicle_split, sql.VEHICLE_SPLIT),
    (work_orders.run_order_key_widening, sql.ORDER_KEY_EXTENSION),
    (workshop.run_workshop_rebuild, sql.WORKSHOP_REBUILD),
    (rule_changes.run_rule_changes, sql.RULE_CHANGES),
    (prescription_records.run_prescription_export, sql.PRESCRIPTION_TOTALS),
]


@pytest.mark.parametrize(("job", "expected"), PLANS, ids=job_name)
def test_plan_matches_sql(compare_on_all_extracts, job, expected):
    compare_on_all_extracts(job, expected)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (staff.run_staff_load, sql.STAFF_LOAD),
        (clinic_load.run_clinic_load, sql.CLINIC_LOAD),
    ],
    ids=job_name,
)
def test_load_matches_sql_with_salted_foreign_keys(
    spark, hostile_dir, monkeypatch, job, expected
):
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    assert_matches_sql(job(spark, hostile_dir), expected, hostile_dir)


def test_order_costs_match_sql(spark, hostile_dir, empty_dir):
    for data_dir in (hostile_dir, empty_dir):
        assert_matches_sql(
            order_costs.run_order_costs(spark, data_dir), sql.ORDER_COSTS, data_dir
        )
