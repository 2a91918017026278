"""Report column headers, and the export of all reports as one pack of delimited text files."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.joins import union_by_name
from cuadra.policy import get_run_date
from cuadra.reports import cards, clinic, debtors, payroll, rentals, retail
from cuadra.session import run_concurrently
from cuadra.sources.delimited import read_delimited, write_delimited
from cuadra.sources.extracts import Extracts
from cuadra.sources.folders import generate_unique_name
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse

MANIFEST_TABLE = "report_manifest"

# Maps each report name to its job and the display header of each exported column.
REPORTS = {
    "tax_rebate": (
        payroll.run_tax_rebate,
        {
            "rut": "ID MECANICO",
            "name": "NOMBRE MECANICO",
            "sueldo": "SALARIO",
            "monto_impuestos": "IMPUESTO ACTUAL",
            "rebated_tax": "IMPUESTO REBAJADO",
            "net_salary": "SUELDO CON REBAJA DE IMPUESTOS",
        },
    ),
    "salary_adjustment": (
        payroll.run_salary_adjustment,
        {
            "rut": "IDENTIFICADOR",
            "name": "NOMBRE MECANICO",
            "sueldo": "SALARIO ACTUAL",
            "raise_amount": "AJUSTE",
            "new_salary": "SUELDO_REAJUSTADO",
        },
    ),
    "invoices": (
        retail.run_invoices_last_year,
        {
            "numfactura": "N° Factura",
            "issued": "Fecha Emisión",
            "client": "RUT cliente",
            "net": "Monto neto",
            "vat": "Monto IVA",
            "total": "Total Factura",
            "band": "Categoría Monto",
            "payment": "Forma de Pago",
        },
    ),
    "credit_status": (
        retail.run_credit_status,
        {
            "rut": "Rut",
            "name": "Cliente",
            "phone": "Teléfono",
            "district": "Comuna",
            "estado": "ESTADO",
            "standing": "Estado Crédito",
            "mail_domain": "Dominio Correo",
        },
    ),
    "stock_alerts": (
        retail.run_stock_alerts,
        {
            "codproducto": "ID",
            "description": "Descripción de Producto",
            "usd": "Compra en USD",
            "pesos": "USD convertido",
            "stock_text": "Stock",
            "alert": "Alerta Stock",
            "offer": "Precio Oferta",
        },
    ),
    "property_fees": (
        rentals.run_property_fees,
        {
            "nro_propiedad": "PROPIEDAD",
            "address": "DIRECCION",
            "rent": "ARRIENDO",
            "fee": "GGCC_ACTUAL",
            "adjusted_fee": "GGCC_AJUSTADO",
            "location_text": "UBICACION",
        },
    ),
    "lease_tenure": (
        rentals.run_lease_tenure,
        {
            "nro_propiedad": "Propiedad",
            "numrut_cli": "Código Arrendatario",
            "started": "Fecha Inicio Arriendo",
            "ended": "Fecha Término Arriendo",
            "days_text": "Días Arriendo",
            "full_years": "Años Arriendo",
            "category": "Clasificación Estado",
        },
    ),
    "rent_by_type": (
        rentals.run_rent_by_type,
        {
            "type_text": "TIPO PROPIEDAD",
            "label": "DESCRIPCION",
            "mean_fee": "PROMEDIO GASTO COMUN",
            "property_count": "CANTIDAD PROPIEDADES",
            "mean_rent": "PROMEDIO VALOR ARRIENDO",
        },
    ),
    "recent_clients": (
        cards.run_recent_clients,
        {
            "rut": "RUT Cliente",
            "name": "Nombre Cliente",
            "occupation": "Profesión Cliente",
            "joined": "Fecha de Inscripción",
            "address": "Dirección Cliente",
        },
    ),
    "credit_increase": (
        cards.run_credit_increase,
        {
            "rut": "RUT_CLIENTE",
            "age": "EDAD",
            "available": "CUPO_DISPONIBLE_COMPRA",
            "client_type": "TIPO_CLIENTE",
        },
    ),
    "doctor_revenue": (
        clinic.run_doctor_revenue,
        {
            "rut_text": "RUT_MÉDICO",
            "name": "NOMBRE_MÉDICO",
            "total_text": "TOTAL_RECAUDADO",
            "unit": "UNIDAD_MEDICA",
        },
    ),
    "unpaid_by_specialty": (
        clinic.run_unpaid_by_specialty,
        {
            "specialty": "ESPECIALIDAD MEDICA",
            "vouchers": "CANTIDAD BONOS",
            "loss_text": "MONTO PÉRDIDA",
            "oldest": "FECHA BONO",
            "status": "ESTADO DE COBRO",
        },
    ),
    "patient_usage": (
        clinic.run_patient_usage,
        {name: name.upper() for name in clinic.PATIENT_USAGE.columns},
    ),
    "after_hours_costs": (
        clinic.run_after_hours_costs,
        {
            "rut": "RUT_PACIENTE",
            "name": "NOMBRE_PACIENTE",
            "health_plan": "SISTEMA_SALUD",
            "cost_text": "COSTO",
            "hr_consulta": "HORARIO_ATENCION",
            "visit_date": "FECHA_CONSULTA",
            "new_cost": "REAJUSTE",
        },
    ),
    "doctor_raise": (
        clinic.run_doctor_raise,
        {
            "rut_text": "RUT_MEDICO",
            "position_name": "CARGO",
            "salary": "SUELDO_ACTUAL",
            "raised_salary": "SUELDO_AUMENTADO",
        },
    ),
    "debtor_analysis": (
        debtors.run_debtor_analysis,
        {
            "rut": "RUT_DEUDOR",
            "name": "NOMBRE DEUDOR",
            "instalments": "TOTAL_CUOTAS",
            "mean_value": "PROMEDIO_VALOR_CUOTAS",
            "oldest_due": "FECHA_MAS_ANTIGUA",
            "phone": "TELEFONO",
            "occupation": "OCUPACION",
            "top_limit": "CUPO_DISP_COMPRA",
        },
    ),
    "card_transactions": (
        cards.run_card_transactions,
        {name: name.upper() for name in cards.CARD_ANALYSIS.columns},
    ),
}


def get_report_headers(job: Callable) -> Mapping[str, str] | None:
    """Return the column-to-header mapping for a report job, or None if the job is not a report."""
    return dict(REPORTS.values()).get(job)


def export_report_pack(
    extracts: Extracts,
    warehouse: Warehouse,
    as_of: date | None = None,
    as_of_overrides: Mapping[str, date] | None = None,
    given: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Export every report as delimited files in a new directory, preserving row order, and return the manifest table.

    Reports use `as_of` unless listed in `as_of_overrides`. DataFrames in `given` are exported instead of
    running their jobs; stock alerts must be supplied this way because their parameters have no defaults.
    The manifest is overwritten last, with row counts read back from the files, so it never references
    an incomplete pack.
    """
    spark, as_of, given = extracts.spark, as_of or get_run_date(), given or {}
    pack = warehouse.path("_packs", generate_unique_name(as_of.isoformat()))
    report_dates = {name: (as_of_overrides or {}).get(name, as_of) for name in REPORTS}
    labels = {name: list(headers.values()) for name, (_, headers) in REPORTS.items()}

    def export_report(name: str) -> None:
        (job, headers), output_dir = REPORTS[name], f"{pack}/{name}"
        job_kwargs = (
            {"as_of": report_dates[name]}
            if "as_of" in inspect.signature(job).parameters
            else {}
        )
        write_delimited(
            given[name] if name in given else job(spark, extracts.folder, **job_kwargs),
            output_dir,
            headers,
        )

    run_concurrently(spark, export_report, REPORTS)
    row_counts = _count_report_records(spark, pack, labels)
    manifest_rows = [
        (name, report_dates[name], labels[name], row_counts[name], f"{pack}/{name}")
        for name in REPORTS
    ]
    schema = "report string, as_of date, headings array<string>, row_count bigint, folder string"
    warehouse.replace(MANIFEST_TABLE, create_literal_df(spark, manifest_rows, schema))
    return warehouse.read(MANIFEST_TABLE)


def _count_report_records(
    spark: SparkSession, pack: str, labels: Mapping[str, Sequence[str]]
) -> dict[str, int]:
    """Count the records in each report's exported files in a single Spark job."""
    records = union_by_name(
        read_delimited(spark, f"{pack}/{name}", headers).select(
            F.lit(name).alias("report")
        )
        for name, headers in labels.items()
    )
    return dict.fromkeys(labels, 0) | dict(records.groupBy("report").count().collect())


def summarize_manifest(manifest: DataFrame) -> DataFrame:
    """Return each report's column count, first header and row count."""
    return manifest.selectExpr(
        "report",
        "size(headings) AS column_count",
        "headings[0] AS first_heading",
        "row_count",
    )


def run_report_pack(
    spark: SparkSession,
    data_dir: str,
    keyword: str,
    exchange_rate: Decimal,
    low: int,
    high: int,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Export all seventeen reports as delimited files with headers, using the given stock alert parameters."""
    given = {
        "stock_alerts": retail.run_stock_alerts(
            spark, data_dir, keyword, exchange_rate, low, high
        )
    }
    return summarize_manifest(
        export_report_pack(
            Extracts(spark, data_dir),
            Warehouse(spark, warehouse_dir),
            as_of,
            given=given,
        )
    )
