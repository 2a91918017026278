"""Inject a failure before each commit and check that the restarted job matches an uninterrupted run.

Incremental and streaming jobs get the same fault injection in `test_increments`.
"""

import pytest

from cuadra.operators.loading import quarantine_table_name
from cuadra.plans import (
    card_analysis,
    clinic_close,
    clinic_load,
    payments,
    register,
    work_orders,
    workshop,
)
from cuadra.plans import duckdb_sql as sql
from cuadra.sources.extracts import read_extract
from tests.support import assert_matches_sql, job_name, run_with_injected_failures

RESUMABLE_JOBS = [
    (clinic_load.run_clinic_load, sql.CLINIC_LOAD),
    (clinic_close.run_year_close, sql.YEAR_CLOSE),
    (clinic_close.run_revenue_backfill, sql.REVENUE_BACKFILL),
    (card_analysis.run_card_analysis_release, sql.CARD_ANALYSIS_RELEASE),
    (register.run_patient_list_widening, sql.PATIENT_LIST_SCHEMA_EVOLUTION),
    (work_orders.run_vehicle_split, sql.VEHICLE_SPLIT),
    (work_orders.run_order_key_widening, sql.ORDER_KEY_EXTENSION),
]


@pytest.mark.parametrize(("job", "expected"), RESUMABLE_JOBS, ids=job_name)
def test_job_resumes_after_failure_and_is_idempotent(
    spark, hostile_dir, warehouse, job, expected
):
    result_df, failure_count = run_with_injected_failures(
        lambda: job(spark, hostile_dir, warehouse.root)
    )
    assert failure_count >= 1
    assert_matches_sql(result_df, expected, hostile_dir)
    assert_matches_sql(job(spark, hostile_dir, warehouse.root), expected, hostile_dir)


def test_interrupted_migration_loses_no_payments(spark, hostile_dir, warehouse):
    migrated_df, _ = run_with_injected_failures(
        lambda: payments.run_payment_method_migration(
            spark, hostile_dir, warehouse.root
        )
    )
    assert_matches_sql(migrated_df, sql.PAYMENT_METHOD_MIGRATION, hostile_dir)
    source_df = read_extract(spark, hostile_dir, "pago")
    unmapped_df = warehouse.read(quarantine_table_name("pago")).drop("broken")
    assert migrated_df.count() + unmapped_df.count() == source_df.count()
    assert unmapped_df.exceptAll(source_df).isEmpty()
    assert {rule.columns for rule in warehouse.spec("pago").rules} == {
        ("id_metodo_pago",)
    }


def test_interrupted_rebuild_restarts_from_scratch(spark, hostile_dir, warehouse):
    result_df, failure_count = run_with_injected_failures(
        lambda: workshop.run_workshop_rebuild(spark, hostile_dir, warehouse.root),
        only="/mantencion/data-",
    )
    assert failure_count == 1
    assert_matches_sql(result_df, sql.WORKSHOP_REBUILD, hostile_dir)
    assert "costo_total" not in warehouse.spec("mantencion").columns
    assert "costo_total" in warehouse.spec(quarantine_table_name("mantencion")).columns
