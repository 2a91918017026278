"""Test incremental jobs by rerunning them against the same warehouse as new input arrives."""

from datetime import date
from functools import partial

import pytest

from cuadra.operators.loading import quarantine_table_name
from cuadra.plans import (
    card_analysis,
    clinic_close,
    payments,
    staff,
    vouchers,
    work_orders,
)
from cuadra.plans import duckdb_sql as sql
from cuadra.schema.tables import SchemaError
from tests.hostile import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    job_name,
    write_landing_file,
    collect_rows,
    run_with_injected_failures,
    write_extracts,
)
from tests.test_streaming import STREAMING_JOBS

TWO_LOAD_SEQUENCE_SQL = """
SELECT id_bono, load_no, 398 + 2 * row_number() OVER (ORDER BY load_no, id_bono) AS sequence_key
FROM (SELECT DISTINCT id_bono, if(year(fecha_carga) < 2025, 1, 2) AS load_no FROM bono_consulta)
"""
REVENUE_SQL = """
SELECT year(fecha_bono)::INTEGER AS visit_year, esp_id, count(*) AS vouchers, sum(costo)::BIGINT AS revenue
FROM bono_consulta GROUP BY 1, 2
"""
# (job, source table that receives new rows, SQL for the expected result after all loads)
INCREMENTAL_JOBS = [
    (payments.run_payment_load, "pago", sql.PAYMENT_LOAD),
    (
        card_analysis.run_card_analysis_increment,
        "transaccion",
        sql.CARD_ANALYSIS_INCREMENTS,
    ),
    (clinic_close.run_patient_totals, "bono_consulta", sql.PATIENT_TOTALS),
    (vouchers.run_voucher_numbering, "bono_consulta", TWO_LOAD_SEQUENCE_SQL),
    (vouchers.run_live_revenue_view, "bono_consulta", REVENUE_SQL),
    (work_orders.run_current_orders, "mantencion", sql.CURRENT_ORDERS),
]
TABLES = generate_edge_case_tables(seed=1)


def is_in_initial_load(row, by_line):
    return row[0] < 2000 if by_line else row[-1] < date(2025, 1, 1)


def write_initial_extracts(base_dir, table):
    initial_rows = [
        row
        for row in TABLES[table]
        if is_in_initial_load(row, by_line=table == "mantencion")
    ]
    return write_extracts(base_dir / "earlier", **TABLES | {table: initial_rows})


@pytest.mark.parametrize(("job", "table", "expected"), INCREMENTAL_JOBS, ids=job_name)
def test_incremental_load_is_exactly_once_despite_failures(
    spark, hostile_dir, warehouse, tmp_path, job, table, expected
):
    initial_dir = write_initial_extracts(tmp_path, table)
    run_with_injected_failures(lambda: job(spark, initial_dir, warehouse.root))
    with pytest.raises(SchemaError, match="made from other input"):
        job(spark, hostile_dir, warehouse.root, load=1)
    result_df, failure_count = run_with_injected_failures(
        lambda: job(spark, hostile_dir, warehouse.root)
    )
    assert failure_count >= 2
    assert_matches_sql(result_df, expected, hostile_dir)
    for input_dir in (initial_dir, hostile_dir):
        assert_matches_sql(job(spark, input_dir, warehouse.root), expected, hostile_dir)


@pytest.mark.parametrize(("job", "expected"), STREAMING_JOBS, ids=job_name)
def test_new_landing_files_are_processed_exactly_once_despite_failures(
    spark, hostile_dir, warehouse, tmp_path, job, expected
):
    for is_initial in (True, False):
        for table in ("transaccion", "bono_consulta", "pago", "mantencion"):
            by_line = table in ("pago", "mantencion")
            write_landing_file(
                tmp_path,
                table,
                [
                    row
                    for row in TABLES[table]
                    if is_in_initial_load(row, by_line) == is_initial
                ],
            )
        result_df, failure_count = run_with_injected_failures(
            lambda: job(spark, hostile_dir, warehouse.root, str(tmp_path))
        )
        assert failure_count >= 1
    assert_matches_sql(result_df, expected, hostile_dir)
    assert_matches_sql(
        job(spark, hostile_dir, warehouse.root, str(tmp_path)), expected, hostile_dir
    )


def test_each_recheck_releases_newly_valid_rows_despite_failures(
    spark, warehouse, tmp_path
):
    payment_rows = [
        {
            "nro_linea": n,
            "id_pago": n,
            "id_bono": n,
            "fecha_pago": date(2025, 1, 1),
            "monto": 5,
        }
        for n in range(4)
    ]
    input_dirs = [
        write_extracts(
            tmp_path / str(n), pago=payment_rows, bono_consulta=[{"id_bono": n}]
        )
        for n in range(3)
    ]
    payments.run_payment_load(spark, input_dirs[0], warehouse.root)
    for voucher_id, failing_table in ((1, "pago"), (2, quarantine_table_name("pago"))):
        recheck = partial(
            payments.run_payment_recheck, spark, input_dirs[voucher_id], warehouse.root
        )
        result_df, failure_count = run_with_injected_failures(
            recheck, only=f"/{failing_table}/"
        )
        assert failure_count == 1
        assert sorted(collect_rows(result_df.select("nro_linea", "accepted"))) == [
            (n, n <= voucher_id) for n in range(4)
        ]


def test_row_with_missing_key_is_quarantined_once(
    spark, hostile_dir, warehouse, tmp_path
):
    for input_dir in (write_initial_extracts(tmp_path, "mantencion"), hostile_dir):
        work_orders.run_current_orders(
            spark, input_dir, warehouse.root, block_width=10, blocks=3
        )
    quarantine_df = warehouse.read(
        quarantine_table_name(work_orders.CURRENT_ORDERS.name)
    ).select("nro_linea")
    assert sorted(collect_rows(quarantine_df)) == sorted(
        (row[0],) for row in TABLES["mantencion"] if row[1] is None or not row[2]
    )


@pytest.mark.parametrize(
    "job",
    [
        staff.run_staff_keys,
        work_orders.run_typed_order_lines,
        work_orders.run_vehicle_split,
    ],
)
def test_one_off_load_rejects_rerun_with_different_input(
    spark, empty_dir, hostile_dir, warehouse, job
):
    job(spark, empty_dir, warehouse.root)
    with pytest.raises(SchemaError, match="made from other input"):
        job(spark, hostile_dir, warehouse.root)
