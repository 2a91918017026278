"""Test job side effects (tables, views and exported files) and the effect of job parameters."""

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadra.operators.evolution import violations_table_name
from cuadra.operators.loading import quarantine_table_name
from cuadra.operators.validation import Batch
from cuadra.parameters import ParameterError
from cuadra.plans import (
    card_tables,
    clinic_close,
    notices,
    order_costs,
    prescriptions,
    register,
    shared_catalog,
    work_orders,
)
from cuadra.plans import duckdb_sql as sql
from cuadra.reports import cards, clinic, debtors, pack, payroll, requests, retail
from cuadra.schema.fields import text
from cuadra.sources.catalog import drop_view
from cuadra.sources.extracts import Extracts, read_extract
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_matches_sql,
    to_multiset,
    list_table_files,
    create_df,
    uri_to_path,
    collect_rows,
    settings,
    write_extracts,
)


def test_invoices(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path,
        factura=[
            (1, datetime(2021, 5, 3), "123-K", 50_000, 9_500, 59_500, 1),
            (2, datetime(2021, 12, 31, 23, 59), None, None, None, None, None),
            (3, datetime(2022, 1, 1), "4-4", 1, 0, 1, 1),
        ],
    )
    assert collect_rows(
        retail.run_invoices_last_year(spark, extracts_dir, date(2022, 6, 1))
    ) == [
        (2, "31 DE DICIEMBRE  2021", None, None, None, None, "ALTO", "CHEQUE"),
        (
            1,
            "03 DE MAYO       2021",
            "00000123-K",
            "    $50.000",
            "     $9.500",
            "    $59.500",
            "BAJO",
            "EFECTIVO",
        ),
    ]


def test_stock_alerts(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path,
        producto=[
            (1, "BOTA-alta", Decimal("0.50"), 81, 4_805, "i"),
            (2, "bota", None, None, 1, "I"),
            (3, "bota", Decimal(1), 1, 1, "N"),
            (4, "gorro", Decimal(1), 1, 1, "I"),
        ],
    )
    assert collect_rows(
        retail.run_stock_alerts(
            spark, extracts_dir, "Bota", Decimal(901), low=40, high=90
        )
    ) == [
        (
            2,
            "Bota",
            "    Sin registro",
            "     Sin registro",
            "Sin dat",
            "Sin datos",
            "N/A".rjust(15),
        ),
        (
            1,
            "Bota-Alta",
            "        0,50 USD",
            "       $451 PESOS",
            "     81",
            "¡Reabastecer pronto!",
            "$4,325".rjust(15),
        ),
    ]


def test_salary_adjustment_preserves_rate_precision(spark):
    employees_df = create_df(
        spark,
        "empleado",
        [{"rut": 1, "pnombre": "Eva", "apaterno": "Paz", "sueldo": 600_001}],
    )
    assert collect_rows(
        payroll.salary_adjustment(employees_df, rate=Decimal("0.035"))
    ) == [(1, "Eva  Paz", 600_001, Decimal("21000.035"), Decimal("621001.035"))]


def test_debtors_are_compared_with_unrounded_max_average(spark, tmp_path):
    people = [{"numrun": n, "cod_ocupacion": 1} for n in (1, 2)]
    card_rows = [
        (10, 1, None, 5),
        (11, 1, None, 7),
        (12, 1, None, 99),
        (20, 2, None, 1),
    ]
    catalog = [("ocupacion", 1, None, "x", None)]

    def get_debtors(*top_amounts):
        instalments = [
            (10, 1, 100),
            (10, 2, 100),
            (11, 1, 100),
            (11, 66, 100),
            *((20, 1, amount) for amount in top_amounts),
        ]
        rows = [
            (card, 1, number, date(2030, 1, 1), amount)
            for card, number, amount in instalments
        ]
        extracts_dir = write_extracts(
            tmp_path / str(len(rows)),
            persona=people,
            tarjeta=card_rows,
            cuota=rows,
            catalogo=catalog,
        )
        analysis_df = debtors.run_debtor_analysis(spark, extracts_dir, date(2031, 1, 1))
        return sorted(
            collect_rows(analysis_df.select("numrun", "instalments", "top_limit"))
        )

    assert get_debtors(200) == get_debtors(200, 201) == [(1, 3, 7)]
    assert get_debtors(200, 200, 201) == [(1, 3, 7), (2, 1, 1)]


def test_report_tables_are_replaced_refreshed_or_appended_to(
    spark, hostile_dir, warehouse
):
    warehouse.replace(cards.CREDIT_INCREASE_TABLE, spark.range(3))
    assert (
        "id"
        not in cards.run_credit_increase(spark, hostile_dir, warehouse.root).columns
    )
    warehouse.create(
        clinic.PATIENT_USAGE.with_columns(text("nota")),
        create_df(spark, "nota string", [("old",)]),
    )
    assert collect_rows(
        clinic.run_patient_usage(spark, hostile_dir, warehouse.root)
        .select("nota")
        .distinct()
    ) == [(None,)]
    first_run, second_run = (
        to_multiset(cards.run_card_transactions(spark, hostile_dir, warehouse.root))
        for _ in range(2)
    )
    assert first_run and second_run == first_run + first_run


def test_dropping_report_view_preserves_source_tables(spark, hostile_dir):
    rows = to_multiset(clinic.run_after_hours_costs(spark, hostile_dir))
    assert to_multiset(spark.sql(f"SELECT * FROM {clinic.AFTER_HOURS_VIEW}")) == rows
    drop_view(spark, clinic.AFTER_HOURS_VIEW)
    assert not spark.catalog.tableExists(clinic.AFTER_HOURS_VIEW)
    assert (
        spark.table("syn_bc").count()
        == read_extract(spark, hostile_dir, "bono_consulta").count()
    )


@pytest.mark.parametrize(
    ("job", "view"),
    [
        (clinic.run_after_hours_costs, "vw_recalculo_costos"),
        (clinic.run_doctor_raise, "vw_aum_medico_x_cargo"),
        (debtors.run_debtor_analysis, "vw_analisis_deudores_periodo"),
    ],
)
def test_report_view_is_readable_from_another_session(spark, hostile_dir, job, view):
    assert (
        to_multiset(job(spark, hostile_dir))
        == to_multiset(spark.newSession().table(view))
        != to_multiset([])
    )


def test_released_catalog_reflects_later_appends(spark, hostile_dir, warehouse):
    catalog_names = dict(
        collect_rows(
            shared_catalog.run_catalog_release(spark, hostile_dir, warehouse.root)
        )
    )
    reader_session = spark.newSession()
    counts_before = [
        reader_session.table(catalog_names[name]).count()
        for name in ("vw_aum_medico_x_cargo", "syn_cbpa")
    ]
    new_batches = {
        "empleado": create_df(spark, "empleado", [{"rut": 5, "car_id": 200}]),
        "persona": create_df(spark, "persona", [{"numrun": 5, "sal_id": 10}]),
    }
    shared_catalog.append_deliveries(warehouse, new_batches, "later", date(2025, 9, 16))
    assert [
        reader_session.table(catalog_names[name]).count() - 1
        for name in ("vw_aum_medico_x_cargo", "syn_cbpa")
    ] == counts_before


def test_report_pack_exports_all_reports_in_row_order_with_headers(
    spark, hostile_dir, warehouse
):
    with settings(spark, NO_COALESCE_SETTINGS):
        summary = pack.run_report_pack(
            spark, hostile_dir, "bota", Decimal(900), 40, 60, warehouse.root
        ).collect()
    records = {}
    for entry in warehouse.read(pack.MANIFEST_TABLE).collect():
        records[entry.report] = []
        for path in sorted(uri_to_path(entry.folder).glob("*.csv")):
            with path.open(encoding="utf-8", newline="") as file:
                header, *lines = csv.reader(file, delimiter=";")
            assert (header, entry.as_of) == (entry.headings, date(2025, 9, 15))
            records[entry.report] += lines
    assert {row.report: row.row_count for row in summary} == {
        name: len(lines) for name, lines in records.items()
    }
    assert len(summary) == 17 and ("invoices", 8, "N° Factura", 0) in summary
    clients = collect_rows(cards.run_recent_clients(spark, hostile_dir).drop("numrun"))
    assert (
        records["recent_clients"]
        == [[value or "" for value in row] for row in clients]
        != []
    )
    row_numbers = [int(line[0]) for line in records["card_transactions"]]
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_service_keys_are_stable_across_price_changes_and_invalid_lines_are_quarantined(
    spark, hostile_dir, warehouse
):
    order_costs.run_order_costs(spark, hostile_dir, warehouse.root)
    prices_df = create_df(spark, "tarifa", [(402, "Frenos", 7), (100, "Aceite", 9)])
    order_costs.compute_order_costs(Extracts(spark, hostile_dir), warehouse, prices_df)
    services_df = warehouse.read("servicio").select("id_servicio", "codigo", "costo")
    assert sorted(collect_rows(services_df)) == [
        (400, 400, 45_000),
        (402, 402, 7),
        (404, 100, 9),
    ]
    quarantined_rows = warehouse.read(
        quarantine_table_name(order_costs.ORDER_COSTS_TABLE)
    ).collect()
    assert {row.broken[0] for row in quarantined_rows} == {
        "ambiguous",
        "mismatch",
        "no_parent",
    }


def test_only_valid_requests_write_tables_and_parameters_do_not_carry_over(
    spark, hostile_dir, warehouse
):
    report_requests = [
        requests.Request("lease_tenure", values)
        for values in ({"min_days": "0.5"}, {}, {"min_days": "3650"})
    ]
    status_df = requests.process_report_requests(
        read_extract(spark, hostile_dir, "propiedad"),
        report_requests,
        warehouse,
        date(2025, 9, 15),
    )
    assert warehouse.tables() == ["call_1", "call_3"]
    first_count, third_count = (
        warehouse.read(table).count() for table in warehouse.tables()
    )
    assert first_count > third_count > 0
    assert collect_rows(status_df.drop("report")) == [
        (1, "ok", first_count),
        (2, "refused", None),
        (3, "ok", third_count),
    ]


@pytest.mark.parametrize(
    ("report", "values"),
    [
        ("unheard_of", {}),
        ("property_fees", {"max_rent": "NaN"}),
        ("property_fees", {"max_rent": "1\n"}),
        ("property_fees", {"max_rent": None}),
        ("property_fees", {"max_rent": "1", "min_days": "1"}),
        ("property_fees", {"max_rent": "1", "districts": "82"}),
    ],
)
def test_invalid_requests_are_rejected(spark, report, values):
    with pytest.raises(ParameterError):
        requests.build_requested_report(
            create_df(spark, "propiedad", []),
            requests.Request(report, values),
            date(2025, 1, 1),
        )


def test_exported_files_have_headers_and_are_sorted_by_line_number(
    spark, hostile_dir, tmp_path
):
    with settings(spark, NO_COALESCE_SETTINGS):
        lines = register.run_register_export(
            spark, hostile_dir, str(tmp_path / "export")
        ).collect()
    written_rows = []
    files = sorted((tmp_path / "export").glob("*.csv"))
    for path in files:
        with path.open(encoding="utf-8", newline="") as file:
            written_rows += [
                (int(record["N° Línea"]), int(record["RUN"]))
                for record in csv.DictReader(file, delimiter=";")
            ]
    assert len(files) > 1
    assert written_rows == sorted((row.line_no, row.numrun) for row in lines)


def test_register_ingestion_rejects_mismatched_headers_and_quarantines_malformed_records(
    spark, warehouse, tmp_path
):
    # The records below are synthetic and deliberately malformed.
    columns = create_df(spark, "persona", []).columns
    (tmp_path / "swapped.csv").write_text(
        ";".join(reversed(columns)) + "\n1" + ";" * 17 + "\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        register.ingest_register_files(warehouse, str(tmp_path / "swapped.csv"), "a")
    (tmp_path / "uneven.csv").write_text(
        "\n".join([";".join(columns), "1" + ";" * 17, "2;K", "3" + ";x" * 18, ""])
    )
    register.ingest_register_files(warehouse, str(tmp_path / "uneven.csv"), "a")
    assert collect_rows(warehouse.read("persona").select("numrun")) == [(1,)]
    assert to_multiset(
        warehouse.read(quarantine_table_name("persona")).select(
            "numrun", F.get("broken", 0)
        )
    ) == to_multiset([("2", "malformed_record"), ("3", "malformed_record")])


def test_notices_are_partitioned_by_due_year(spark, hostile_dir, tmp_path):
    notices.run_instalment_notices(spark, hostile_dir, str(tmp_path / "notices"))
    for year, expected in (("2024", "2024"), (notices.UNDATED, None)):
        partition_df = spark.read.parquet(
            str(tmp_path / "notices" / f"due_year={year}")
        )
        assert collect_rows(
            partition_df.select(F.right("due_text", F.lit(4))).distinct()
        ) == [(expected,)]


def test_late_arriving_vouchers_rewrite_only_their_year_partition(spark, warehouse):
    def create_vouchers(*visits):
        common_fields = {"pac_run": 1, "rut_med": 1, "costo": 10}
        rows = [
            common_fields | {"id_bono": voucher_id, "fecha_bono": date(year, 6, 1)}
            for voucher_id, year in visits
        ]
        return create_df(spark, "bono_consulta", rows)

    employees_df = create_df(spark, "empleado", [{"rut": 1, "car_id": 200}])
    closed_df = create_vouchers((1, 2022), (2, 2023))
    late_df = create_vouchers((3, 2023))
    initial_revenue_df = clinic_close.compute_yearly_revenue(
        closed_df, employees_df
    ).withColumn("previous_revenue", F.col("revenue"))
    warehouse.create(clinic_close.REVENUE_HISTORY, initial_revenue_df)
    clinic_close.merge_patient_totals(warehouse, closed_df, "closed")
    tables = (clinic_close.REVENUE_HISTORY.name, clinic_close.PATIENT_TOTALS.name)
    files_before = [list_table_files(warehouse, table) for table in tables]

    clinic_close.restate_revenue(
        warehouse, closed_df.union(late_df), late_df, employees_df
    )
    clinic_close.merge_patient_totals(warehouse, late_df, "late")
    assert sorted(collect_rows(warehouse.read(tables[0]))) == [
        (2022, 1, 10, 10),
        (2023, 1, 20, 10),
    ]
    for table, files in zip(tables, files_before):
        assert files & list_table_files(warehouse, table) == set(
            warehouse.read(table, partitions=[2022]).inputFiles()
        )


def test_order_line_merge_handles_out_of_order_and_duplicate_batches(
    spark, hostile_dir, warehouse
):
    lines_df = read_extract(spark, hostile_dir, "mantencion")
    for batch_id, predicate in (
        ("new", "nro_linea >= 2000"),
        ("old", "nro_linea < 2000"),
        ("again", "nro_linea < 3000"),
    ):
        work_orders.merge_order_lines(warehouse, lines_df.filter(predicate), batch_id)
    stored_df = warehouse.read(work_orders.CURRENT_ORDERS.name)
    assert_matches_sql(
        stored_df.select(stored_df.columns[:7]), sql.CURRENT_ORDERS, hostile_dir
    )


def test_existing_plate_keeps_its_surrogate_key_across_loads(spark, warehouse):
    for batch_id, plates in (("a", ["zz-1", "aa 2"]), ("b", ["bb3", "ZZ1"])):
        lines_df = create_df(
            spark,
            "mantencion",
            [{"nro_linea": n, "patente_auto": plate} for n, plate in enumerate(plates)],
        )
        work_orders.extract_vehicles(warehouse, lines_df, batch_id)
    assert sorted(collect_rows(warehouse.read("vehiculo"))) == [
        (165, "ZZ1"),
        (170, "AA2"),
        (175, "BB3"),
    ]
    assert "patente_auto" not in warehouse.spec(work_orders.VEHICLE_LINES_TABLE).columns


def test_widening_order_key_updates_primary_and_foreign_key_constraints(
    spark, hostile_dir, warehouse
):
    report_df = work_orders.run_order_key_widening(spark, hostile_dir, warehouse.root)
    [primary_key], [foreign_key] = (
        warehouse.spec("mantencion").rules,
        warehouse.spec("detalle_servicio").rules,
    )
    assert (
        primary_key.columns
        == foreign_key.parent_columns
        == ("num_mantencion", "cod_sucursal")
    )
    key_violations = warehouse.read(
        violations_table_name("mantencion", "key")
    ).collect()
    assert {row.problem for row in key_violations} == {"null_key", "conflict"}
    branch_columns = ("nro_linea", "cod_sucursal")
    assert to_multiset(
        warehouse.read("detalle_servicio").select(*branch_columns)
    ) == to_multiset(report_df.select(*branch_columns))


def test_card_rebuild_does_not_rewrite_child_tables(spark, hostile_dir, warehouse):
    card_tables.run_card_rebuild(spark, hostile_dir, warehouse.root)
    files_before = {
        table: list_table_files(warehouse, table)
        for table in ("tarjeta", "cuota", "transaccion")
    }
    card_tables.rebuild_cards(warehouse)
    assert [
        table
        for table, files in files_before.items()
        if files != list_table_files(warehouse, table)
    ] == ["tarjeta"]


def test_prescription_model_is_migrated_and_loaded_with_surrogate_keys(
    spark, warehouse
):
    def create_batch(schema, *rows):
        df = create_df(spark, schema, rows)
        return Batch(df, df.columns[0])

    feeds = {
        "region": create_batch("id_region int, nombre string", (1, "Sur")),
        "comuna": create_batch(
            "codigo int, nombre string, id_region int",
            (80, "Uno", 1),
            (81, "Dos", 2),
            (82, "Tres", 1),
        ),
        "paciente": create_batch(
            "rut_pac int, dv_pac string, pnombre string, ap_paterno string, cod_comuna int",
            (1, "K", "Eva", "Paz", 82),
            (2, "K", "Eva", "Paz", 81),
        ),
        "medicamento": create_batch(
            "id_medicamento int, nombre string, stock int, id_tipo_med int, precio_unitario int",
            (1, "Uno", 1, 1, 1000),
            (2, "Dos", 1, 2, 999),
        ),
    }
    summary = {
        row.table_name: row
        for row in prescriptions.build_model(warehouse, feeds).collect()
    }
    assert len(summary) == 14
    assert [summary[table][-2:] for table in (*feeds, "receta")] == [
        (1, 0),
        (2, 1),
        (1, 1),
        (1, 1),
        (0, 0),
    ]
    assert collect_rows(
        warehouse.read("paciente").select("rut_pac", "id_comuna", "fecha_nacimiento")
    ) == [(1, 1103, None)]
    assert warehouse.spec("dosis").columns[2:] == [
        "unidades_medicamento",
        "frecuencia_dosis",
        "dias_tratamiento",
    ]
    assert [
        rule.columns for rule in warehouse.spec("pago").rules if rule.name == "method"
    ] == [("id_metodo_pago",)]


def test_pharmacy_load_populates_all_tables_without_losing_rows(
    spark, sample_dir, warehouse
):
    feeds = prescriptions.build_pharmacy_feeds(Extracts(spark, sample_dir))
    summary = prescriptions.run_pharmacy_load(
        spark, sample_dir, warehouse.root
    ).collect()
    assert len(summary) == 14 and all(row.stored_rows > 0 for row in summary)
    assert all(
        row.stored_rows + row.quarantined_rows == feeds[row.table_name].rows.count()
        for row in summary
    )
    stored_doctors = warehouse.read("medico").collect()
    existing_values = {
        "key": {row.rut_med for row in stored_doctors},
        "phone": {row.telefono for row in stored_doctors},
    }
    assert (
        len(stored_doctors)
        == len(existing_values["key"])
        == len(existing_values["phone"])
    )
    for row in (
        warehouse.read(quarantine_table_name("medico"))
        .filter("rut_med IS NOT NULL")
        .collect()
    ):
        assert row.broken != ["key"] or row.rut_med in existing_values["key"]
        assert row.broken != ["phone"] or row.telefono in existing_values["phone"]
