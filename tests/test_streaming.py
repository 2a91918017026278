"""Compare each stream's final table with its reference SQL query, and test late, duplicate and out-of-order data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cuadra.streaming import cards, clinic, workshop
from cuadra.streaming import duckdb_sql as sql
from cuadra.streaming.feeds import read_landing_stream
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_matches_sql,
    create_df,
    job_name,
    write_landing_file,
    uri_to_path,
    collect_rows,
    settings,
)

STREAMING_JOBS = [
    (cards.run_repricing_stream, sql.REPRICED_PURCHASES),
    (cards.run_limit_alert_stream, sql.LIMIT_ALERTS),
    (clinic.run_doctor_revenue_stream, sql.MONTHLY_DOCTOR_REVENUE),
    (clinic.run_overdue_voucher_stream, sql.OVERDUE_VOUCHERS),
    (clinic.run_payment_quality_stream, sql.PAYMENT_QUALITY),
    (workshop.run_order_state_stream, sql.ORDER_STATES),
]


@pytest.mark.parametrize(("job", "expected"), STREAMING_JOBS, ids=job_name)
def test_stream_matches_sql(compare_on_all_extracts, job, expected):
    compare_on_all_extracts(job, expected)


@pytest.mark.parametrize(("job", "expected"), STREAMING_JOBS, ids=job_name)
def test_single_batch_with_many_partitions_matches_sql(
    spark, hostile_dir, job, expected
):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_matches_sql(job(spark, hostile_dir), expected, hostile_dir)


def make_order_lines(*line_numbers):
    return [
        {
            "nro_linea": n,
            "num_mantencion": 1,
            "cod_sucursal": "T01",
            "estado": "Reserva",
        }
        for n in line_numbers
    ]


def test_backlog_is_processed_in_bounded_micro_batches(spark, warehouse, tmp_path):
    for line_number in range(3):
        write_landing_file(tmp_path, "mantencion", make_order_lines(line_number))
    workshop.run_order_state_stream(spark, str(tmp_path), warehouse.root, batch_bytes=1)
    assert warehouse.files.names(
        warehouse.path("_progress", "order_states", "commits")
    ) == ["0", "1", "2"]


def test_stream_fails_when_order_lines_arrive_out_of_order(spark, warehouse, tmp_path):
    write_landing_file(tmp_path, "mantencion", make_order_lines(1, 3))
    workshop.run_order_state_stream(spark, str(tmp_path), warehouse.root)
    write_landing_file(tmp_path, "mantencion", make_order_lines(2))
    with pytest.raises(Exception, match="came out of order"):
        workshop.run_order_state_stream(spark, str(tmp_path), warehouse.root)


def make_purchase(transaction_id, day, amount, load_date):
    return transaction_id, 1, datetime(2024, 5, day), amount, 1, 1, load_date


def test_duplicate_arriving_years_late_is_dropped(spark, warehouse, tmp_path):
    catalog_df = create_df(spark, "catalogo", [("sucursal", 1, None, "Alameda", None)])
    first = make_purchase(1, 1, 200_010, date(2024, 5, 1))
    second = make_purchase(2, 2, 600_000, date(2027, 1, 1))
    for rows in ([first, first], [second], [second, first]):
        write_landing_file(tmp_path, "transaccion", rows)
        cards.stream_repriced_purchases(
            read_landing_stream(spark, str(tmp_path), "transaccion"),
            catalog_df,
            warehouse,
        )
    repriced_df = warehouse.read(cards.REPRICED_PURCHASES.name).select(
        "nro_transaccion", "monto_reajustado"
    )
    assert sorted(collect_rows(repriced_df)) == [(1, 210_011), (2, 600_000)]


def test_late_purchases_update_and_retract_alert_without_reading_other_months(
    spark, warehouse, tmp_path
):
    limits_df = create_df(
        spark, "tarjeta", [{"nro_tarjeta": 1, "cupo_disp_compra": 100}]
    )

    def ingest_and_get_alerts(*purchases):
        write_landing_file(tmp_path, "transaccion", purchases)
        cards.stream_limit_alerts(
            read_landing_stream(spark, str(tmp_path), "transaccion"),
            limits_df,
            warehouse,
        )
        return collect_rows(
            warehouse.read(cards.LIMIT_ALERTS.name).select(
                "nro_transaccion", "spent_then", "month_total"
            )
        )

    on_time_date = date(2024, 5, 31)
    late_date = date(2025, 8, 1)
    june_purchase = (9, 1, datetime(2024, 6, 1), 5, 1, 1, late_date)
    assert ingest_and_get_alerts(
        make_purchase(1, 10, 100, on_time_date),
        make_purchase(2, 20, 1, on_time_date),
        june_purchase,
    ) == [(2, 101, 101)]
    june_file = (
        warehouse.read(cards.SPENDING_TABLE)
        .filter("nro_transaccion = 9")
        .selectExpr("input_file_name()")
        .first()[0]
    )
    uri_to_path(june_file).write_text(
        "spoiled for the test, so that reading it would fail"
    )
    assert ingest_and_get_alerts(make_purchase(3, 5, 30, late_date)) == [(1, 130, 131)]
    assert ingest_and_get_alerts(make_purchase(4, 1, -31, late_date)) == []


def test_early_and_late_arriving_payments_are_applied_without_state_store(
    spark, warehouse, tmp_path
):
    def ingest_and_get_open_voucher_ids(table, rows):
        write_landing_file(tmp_path, table, rows)
        clinic.run_overdue_voucher_stream(spark, str(tmp_path), warehouse.root)
        return sorted(
            row.id_bono for row in warehouse.read(clinic.OPEN_VOUCHERS.name).collect()
        )

    def make_payment(voucher_id, payment_date):
        return {
            "nro_linea": voucher_id,
            "id_bono": voucher_id,
            "fecha_pago": payment_date,
            "monto": Decimal(5),
        }

    assert (
        ingest_and_get_open_voucher_ids("pago", [make_payment(1, date(2023, 12, 1))])
        == []
    )
    assert ingest_and_get_open_voucher_ids(
        "bono_consulta",
        [{"id_bono": n, "fecha_bono": date(2024, 1, 1)} for n in (1, 2, 3)],
    ) == [2, 3]
    assert ingest_and_get_open_voucher_ids(
        "pago", [make_payment(2, date(2024, 1, 31)), make_payment(3, date(2024, 2, 1))]
    ) == [3]
    assert "state" not in warehouse.files.names(
        warehouse.path("_progress", clinic.OPEN_VOUCHERS.name)
    )
