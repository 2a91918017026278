"""Check that a delivery is claimed and written in one pass and that debtor view queries scan instalments once."""

from datetime import date

import pytest

from cuadra.plans import shared_catalog
from cuadra.reports import debtors
from cuadra.schema.tables import SchemaError, TableSpec
from tests.support import (
    to_multiset,
    with_read_counter,
    create_df,
    get_executed_plan,
    collect_rows,
    run_with_injected_failures,
    settings,
    write_extracts,
)

NOTES_SCHEMA = "n bigint, note string"
EDGE_CASE_NOTES = [(1, "a"), (1, "a"), (2, ""), (3, None), (None, None)]


def test_delivery_is_read_once(spark, warehouse):
    for table in ("persona", "bono_consulta", "catalogo"):
        warehouse.create(TableSpec.like(table, create_df(spark, table, [])))
    cards_df, get_read_count = with_read_counter(
        create_df(spark, "tarjeta", [{"nro_tarjeta": n} for n in range(5)])
    )
    shared_catalog.append_deliveries(
        warehouse, {"tarjeta": cards_df}, "monday", date(2025, 9, 15)
    )
    assert get_read_count() == warehouse.read("tarjeta").count() == 5


@pytest.mark.parametrize(
    ("values", "filed_by"),
    [(EDGE_CASE_NOTES, None), ([], None), (EDGE_CASE_NOTES, "n")],
)
def test_append_with_claim_is_idempotent_and_rejects_different_rows(
    spark, warehouse, values, filed_by
):
    df = create_df(spark, NOTES_SCHEMA, values)
    warehouse.create(TableSpec.like("notes", df, filed_by=filed_by))
    _, failure_count = run_with_injected_failures(
        lambda: warehouse.append("notes", df, "monday", claim=True)
    )
    assert failure_count == 2
    with pytest.raises(SchemaError, match="made from other input"):
        warehouse.append(
            "notes",
            create_df(spark, NOTES_SCHEMA, [(9, "b"), *values[1:]]),
            "monday",
            claim=True,
        )
    warehouse.append(
        "notes", create_df(spark, NOTES_SCHEMA, values[::-1]), "monday", claim=True
    )
    assert warehouse.claim_load("notes", "monday", df) == len(values)
    assert to_multiset(warehouse.read("notes")) == to_multiset(values)


def test_claimed_but_uncommitted_load_rejects_different_rows(spark, warehouse):
    df = create_df(spark, NOTES_SCHEMA, EDGE_CASE_NOTES)
    warehouse.create(TableSpec.like("notes", df))
    warehouse.claim_load("notes", "monday", df)
    with pytest.raises(SchemaError, match="made from other input"):
        warehouse.append("notes", df.distinct(), "monday", claim=True)
    assert not warehouse.has_load("notes", "monday")


@pytest.mark.parametrize("column", ["mean_value", "instalments", "oldest_due"])
def test_selecting_one_debtor_view_column_scans_instalments_once(
    spark, hostile_dir, column
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        debtors.run_debtor_analysis(spark, hostile_dir)
        assert (
            get_executed_plan(spark.table(debtors.DEBTOR_VIEW).select(column)).count(
                "/cuota.parquet"
            )
            == 1
        )


def test_debtor_with_null_instalment_numbers_is_included(spark, tmp_path):
    due_date = date(2024, 3, 5)
    data_dir = write_extracts(
        tmp_path,
        persona=[{"numrun": 1, "cod_ocupacion": 1}],
        tarjeta=[(10, 1, None, 5), (11, 1, None, 99), (20, None, None, 1)],
        cuota=[(10, 1, None, due_date, amount) for amount in (10, 10, 40, None)]
        + [(11, 1, 1, None, 1), (20, 1, 1, due_date, 21)],
        catalogo=[("ocupacion", 1, None, "x", None)],
    )
    analysis_df = debtors.run_debtor_analysis(spark, data_dir)
    assert collect_rows(
        analysis_df.select("numrun", "instalments", "mean_value", "top_limit")
    ) == [(1, 0, 20, 5)]
