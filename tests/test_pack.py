"""Test that the report pack counts rows in one job and its most selective reports don't rescan their input to sort."""

from datetime import date

from cuadra.reports import cards, pack
from cuadra.sources.extracts import Extracts
from tests.support import with_read_counter, create_df, collect_rows

CATALOG = [("sucursal", 1, None, "alameda 1", None), ("ocupacion", 13, None, "", None)]


def test_card_transactions_scans_input_once_and_preserves_nulls_and_duplicates(spark):
    card_amounts = [
        (2, 600_000),
        (None, 600_000),
        (2, 600_000),
        (1, 200_000),
        (1, None),
        (1, 5),
    ]
    rows = [
        {"nro_tarjeta": card, "monto_total_transaccion": amount, "id_sucursal": 1}
        for card, amount in card_amounts
    ]
    purchases_df, get_read_count = with_read_counter(
        create_df(spark, "transaccion", rows)
    )
    report_df = cards.card_transactions(
        purchases_df, create_df(spark, "catalogo", CATALOG)
    )
    assert collect_rows(
        report_df.select(
            "num_analisis", "nro_tarjeta", "fecha_transaccion", "monto_reajustado"
        )
    ) == [
        (1, 1, None, 210_000),
        (2, 2, None, 600_000),
        (3, 2, None, 600_000),
        (4, None, None, 600_000),
    ]
    assert get_read_count() == len(rows)


def test_recent_clients_scans_input_once_for_mean_and_once_to_filter(spark):
    signups = [
        (5, date(2024, 1, 1)),
        (None, date(2024, 1, 1)),
        (5, date(2024, 1, 1)),
        (6, date(2000, 1, 1)),
        (7, None),
    ]
    rows = [
        {
            "numrun": n,
            "fecha_inscripcion": signup_date,
            "cod_tipo_cliente": 10,
            "cod_ocupacion": 13,
        }
        for n, signup_date in signups
    ]
    clients_df, get_read_count = with_read_counter(create_df(spark, "persona", rows))
    report_df = cards.recent_clients(clients_df, create_df(spark, "catalogo", CATALOG))
    assert collect_rows(report_df.select("numrun", "occupation")) == [
        (5, None),
        (5, None),
        (None, None),
    ]
    assert get_read_count() == 2 * len(rows)


def test_manifest_row_counts_do_not_trigger_a_job_per_report(
    spark, warehouse, monkeypatch
):
    rows_by_report = {
        "none": [],
        "nulls": [(None,), (None,)],
        "breaks": [('a\n"b";',), ("",), (" ",)],
        "plain": [("a",)],
    }
    monkeypatch.setattr(
        pack,
        "REPORTS",
        dict.fromkeys(rows_by_report, (cards.run_recent_clients, {"note": "Nota"})),
    )
    report_dfs = {
        name: create_df(spark, "note string", rows)
        for name, rows in rows_by_report.items()
    }
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "pack")
    try:
        manifest_df = pack.export_report_pack(
            Extracts(spark, "unread"), warehouse, given=report_dfs
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert dict(collect_rows(manifest_df.select("report", "row_count"))) == {
        name: len(rows) for name, rows in rows_by_report.items()
    }
    assert (
        len(rows_by_report)
        < len(tracker.getJobIdsForGroup("pack"))
        <= len(rows_by_report) + 3
    )
