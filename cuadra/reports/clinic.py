"""Clinic reports on vouchers, doctors and patients."""

from collections.abc import Sequence
from datetime import date, time
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import Band, in_any_band, apply_tier_rate
from cuadra.functions.columns import ascending, desc_nulls_first
from cuadra.functions.dates import in_last_year, in_years, is_after, started_years
from cuadra.functions.masks import (
    SLASHED_SHORT_DATE,
    grouped,
    money,
    format_national_id,
    format_numeric_date,
    right_align,
    zero_filled,
)
from cuadra.functions.numbers import zero_if_null, rounded_mean, multiply_exact
from cuadra.functions.text import (
    contains_ignore_case,
    empty_as_null,
    spaced,
    text_or_default,
    title_case,
)
from cuadra.operators.joins import anti_join_aggregated, with_totals
from cuadra.operators.ordering import sort_rows
from cuadra.operators.spreading import total_rows
from cuadra.policy import NON_BILLING_POSITIONS, NO_HEALTH_SYSTEM, get_run_date
from cuadra.schema.fields import integer, small_integer, text
from cuadra.schema.tables import TableSpec
from cuadra.sources.extracts import Extracts, get_code_lookup, get_health_systems
from cuadra.sources.views import publish_view, build_select_list, column_to_sql
from cuadra.sources.warehouse import Warehouse

# Health systems whose patients are excluded from the clinic's budget.
UNBUDGETED_SYSTEMS = ("I", "CP")

# After-hours repricing: the cutoff time, the eligible health plan id ranges and the rate for each cost tier.
CLOSING_TIME = time(17, 15)
SURCHARGED_PLANS = (Band(10, 40, "public"), Band(50, 100, "private"))
AFTER_HOURS_TIERS = (
    Band(15_000, 25_000, Decimal("1.15")),
    Band(25_000, None, Decimal("1.20")),
)

# Doctors whose position name contains this keyword have their salary multiplied by this factor.
CARE_KEYWORD = "atención"
CARE_RAISE_FACTOR = Decimal("1.15")

DOCTOR_REVENUE_TABLE = "recaudacion_bonos_medicos"
AFTER_HOURS_VIEW = "vw_recalculo_costos"
AFTER_HOURS_SOURCES = ("bono_consulta", "persona", "catalogo")
DOCTOR_RAISE_VIEW = "vw_aum_medico_x_cargo"
DOCTOR_RAISE_SOURCES = ("empleado", "catalogo")
PATIENT_USAGE = TableSpec(
    "cant_bonos_pacientes_annio",
    [
        small_integer("annio_calculo"),
        integer("pac_run"),
        text("dv_run"),
        small_integer("edad"),
        integer("cantidad_bonos"),
        integer("monto_total_bonos"),
        text("sistema_salud"),
    ],
)


def get_billing_doctors(
    staff: DataFrame, excluded_positions: Sequence[int] = NON_BILLING_POSITIONS
) -> DataFrame:
    """Return staff with a non-null, non-excluded position, renaming `rut` to `rut_med`."""
    return staff.filter(~F.col("car_id").isin(*excluded_positions)).withColumnRenamed(
        "rut", "rut_med"
    )


def doctor_revenue(
    vouchers: DataFrame, staff: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return last year's voucher revenue per billing doctor, omitting doctors with no vouchers that year."""
    revenue = (
        vouchers.filter(in_last_year("fecha_bono", as_of))
        .groupBy("rut_med")
        .agg(F.sum("costo").alias("total"))
    )
    return (
        revenue.join(get_billing_doctors(staff), "rut_med")
        .join(get_code_lookup(catalog, "unidad", "uni_id"), "uni_id", "left")
        .select(
            F.col("rut_med").alias("rut"),
            format_national_id(zero_filled("rut_med", 8), "dv_run").alias("rut_text"),
            F.upper(spaced("pnombre", "apaterno", "amaterno")).alias("name"),
            "total",
            money("total", 9).alias("total_text"),
            right_align(title_case(text_or_default("nombre", "Sin Unidad")), 35).alias(
                "unit"
            ),
        )
    )


def get_unpaid_vouchers(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return deduplicated vouchers with no matching payment, with each voucher's source row count in `copies`.

    Both sides are aggregated to one row per voucher before the anti join.
    """
    detail_aggs = (
        F.max(column).alias(column)
        for column in ("pac_run", "esp_id", "fecha_bono", "costo")
    )
    deduped_vouchers = vouchers.groupBy("id_bono").agg(
        F.count("*").alias("copies"), *detail_aggs
    )
    return anti_join_aggregated(
        deduped_vouchers, payments, "id_bono", total_rows(vouchers, payments)
    )


def unpaid_by_specialty(
    vouchers: DataFrame, payments: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate unpaid voucher losses by specialty name, including duplicate vouchers.

    A specialty's loss is collectable if its latest unpaid voucher is dated last year or later.
    """
    loss = F.sum(F.col("costo") * F.col("copies"))
    is_collectable = F.year(F.max("fecha_bono")) >= as_of.year - 1
    return (
        get_unpaid_vouchers(vouchers, payments)
        .join(get_code_lookup(catalog, "especialidad", "esp_id"), "esp_id")
        .groupBy("nombre")
        .agg(
            F.upper("nombre").alias("specialty"),
            F.sum("copies").alias("vouchers"),
            loss.alias("loss"),
            right_align(money(loss, 9), 15).alias("loss_text"),
            format_numeric_date(F.min("fecha_bono")).alias("oldest"),
            F.when(is_collectable, "COBRABLE").otherwise("INCOBRABLE").alias("status"),
        )
    )


def patient_usage(
    patients: DataFrame, vouchers: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return budgeted patients whose visit count this year is at most last year's rounded mean per patient seen."""
    visits_last_year = (
        vouchers.filter(in_last_year("fecha_bono", as_of)).groupBy("pac_run").count()
    )
    budgeted_systems = get_health_systems(catalog).filter(
        ~F.col("sigla").isin(*UNBUDGETED_SYSTEMS)
    )
    usage = with_totals(
        patients.join(budgeted_systems, "sal_id").withColumnRenamed(
            "numrun", "pac_run"
        ),
        vouchers.filter(in_years("fecha_bono", as_of.year)),
        "pac_run",
        cantidad_bonos=F.count("*"),
        monto_total_bonos=F.sum("costo"),
    )
    return usage.filter(
        F.col("cantidad_bonos") <= visits_last_year.agg(rounded_mean("count")).scalar()
    ).select(
        F.lit(as_of.year).alias("annio_calculo"),
        "pac_run",
        empty_as_null("dvrun").alias("dv_run"),
        started_years("fecha_nacimiento", F.lit(as_of)).alias("edad"),
        "cantidad_bonos",
        "monto_total_bonos",
        text_or_default(F.upper("nombre"), NO_HEALTH_SYSTEM).alias("sistema_salud"),
    )


def after_hours_costs(
    vouchers: str, patients: str, catalog: str, as_of: date, cutoff: time = CLOSING_TIME
) -> str:
    """Build the SQL query that reprices last year's visits after the cutoff under a public or private plan."""
    select_list = build_select_list(
        rut=format_national_id(right_align(grouped("pac_run", 8), 15), "dvrun"),
        name=F.upper(spaced("appaterno", "apmaterno", "pnombre")),
        health_plan=text_or_default(title_case("nombre"), "Sin sistema de salud"),
        cost_text=right_align(money("costo", 5), 25),
        hr_consulta=F.col("hr_consulta"),
        visit_date=format_numeric_date("fecha_bono", SLASHED_SHORT_DATE),
        new_cost=apply_tier_rate("costo", AFTER_HOURS_TIERS),
    )
    is_after_hours_last_year = in_last_year("fecha_bono", as_of) & is_after(
        "hr_consulta", cutoff
    )
    return f"""
        SELECT id_bono, {select_list}
        FROM {vouchers} JOIN {patients} ON numrun = pac_run JOIN {catalog} ON lista = 'salud' AND codigo = sal_id
        WHERE {column_to_sql(is_after_hours_last_year & in_any_band("sal_id", SURCHARGED_PLANS))}
    """


def doctor_raise(
    staff: str,
    catalog: str,
    keyword: str = CARE_KEYWORD,
    factor: Decimal = CARE_RAISE_FACTOR,
) -> str:
    """Build the SQL query for raises of staff whose position name contains the keyword. Null salaries count as 0."""
    salary = zero_if_null("sueldo")
    select_list = build_select_list(
        rut_text=format_national_id(right_align(zero_filled("rut", 8), 15), "dv_run"),
        position_name=F.col("nombre"),
        salary=right_align(grouped(salary, 8), 20),
        raised_salary=right_align(grouped(multiply_exact(salary, factor), 8), 20),
    )
    return f"""
        SELECT rut, {select_list}
        FROM {staff} JOIN {catalog} ON lista = 'cargo' AND codigo = car_id
        WHERE {column_to_sql(contains_ignore_case("nombre", keyword))}
    """


def rebuild_doctor_revenue(
    extracts: Extracts, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Overwrite the doctor revenue table, including its schema, and read it back."""
    report_df = doctor_revenue(
        extracts["bono_consulta"], extracts["empleado"], extracts["catalogo"], as_of
    )
    warehouse.replace(DOCTOR_REVENUE_TABLE, report_df)
    return warehouse.read(DOCTOR_REVENUE_TABLE)


def refresh_patient_usage(
    extracts: Extracts, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Truncate and reload the patient usage table, preserving its schema, and read it back."""
    report_df = patient_usage(
        extracts["persona"], extracts["bono_consulta"], extracts["catalogo"], as_of
    )
    warehouse.create(PATIENT_USAGE)
    warehouse.refresh(PATIENT_USAGE.name, report_df)
    return warehouse.read(PATIENT_USAGE.name)


def run_doctor_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the table of last year's revenue per doctor and return it sorted by total."""
    table_df = rebuild_doctor_revenue(
        Extracts(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        as_of or get_run_date(),
    )
    return table_df.orderBy(ascending("total"), "rut")


def run_unpaid_by_specialty(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report unpaid voucher losses per specialty and whether they are still collectable."""
    extracts = Extracts(spark, data_dir)
    report_df = unpaid_by_specialty(
        extracts["bono_consulta"],
        extracts["pago"],
        extracts["catalogo"],
        as_of or get_run_date(),
    )
    return report_df.orderBy(
        "vouchers", desc_nulls_first("loss_text"), ascending("nombre")
    )


def run_patient_usage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the patient usage table and return it sorted by visit count and age."""
    table_df = refresh_patient_usage(
        Extracts(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        as_of or get_run_date(),
    )
    return table_df.orderBy("cantidad_bonos", desc_nulls_first("edad"), "pac_run")


def run_after_hours_costs(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Publish the view of repriced after-hours visits and return it sorted by date string and patient."""
    build_query = partial(after_hours_costs, as_of=as_of or get_run_date())
    view = publish_view(
        Extracts(spark, data_dir), AFTER_HOURS_VIEW, build_query, *AFTER_HOURS_SOURCES
    )
    return sort_rows(view, desc_nulls_first("visit_date"), "rut", "id_bono")


def run_doctor_raise(
    spark: SparkSession, data_dir: str, factor: Decimal = CARE_RAISE_FACTOR
) -> DataFrame:
    """Publish the view of raises for doctors in patient care and return it sorted by raised salary."""
    build_query = partial(doctor_raise, factor=factor)
    view = publish_view(
        Extracts(spark, data_dir), DOCTOR_RAISE_VIEW, build_query, *DOCTOR_RAISE_SOURCES
    )
    return view.orderBy(desc_nulls_first("raised_salary"), "rut")
