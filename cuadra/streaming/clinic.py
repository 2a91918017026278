"""Streaming jobs for clinic vouchers and payments: revenue, overdue vouchers and payment data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import is_true
from cuadra.functions.dates import month_start
from cuadra.functions.numbers import sum_or_zero
from cuadra.operators.joins import prefilter_by_batch_keys, union_by_name
from cuadra.operators.loading import load_batch, quarantine_table_name
from cuadra.operators.merging import append_deduplicated, merge_aggregates, upsert
from cuadra.operators.validation import VIOLATIONS_COLUMN, Batch
from cuadra.plans.payments import PAYMENTS
from cuadra.policy import get_run_date
from cuadra.reports.clinic import get_billing_doctors
from cuadra.schema.fields import amount, date_field, integer, text
from cuadra.schema.tables import (
    TableSpec,
    key_block_partition_expr,
    month_partition_expr,
)
from cuadra.sources.extracts import read_extract
from cuadra.sources.warehouse import Warehouse
from cuadra.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_landing_stream,
)

PAYMENT_TERM_DAYS = 30

SEEN_VOUCHERS_TABLE = "seen_vouchers"
MONTHLY_REVENUE = TableSpec(
    "doctor_revenue_by_month",
    [
        integer("rut_med"),
        date_field("month_start"),
        integer("vouchers"),
        integer("revenue"),
        date_field("last_visit"),
    ],
    partition_by="year(month_start)",
)
VOUCHER_EVENTS_TABLE = "voucher_events"
OPEN_VOUCHERS = TableSpec(
    "open_vouchers",
    [
        integer("id_bono"),
        integer("pac_run"),
        date_field("fecha_bono"),
        integer("costo"),
        date_field("deadline"),
    ],
    partition_by=month_partition_expr("fecha_bono"),
)
OVERDUE_VOUCHERS_TABLE = "overdue_vouchers"
STREAMED_PAYMENTS = PAYMENTS.without_rules("method", "bank")
PAYMENT_QUALITY = TableSpec(
    "payment_quality",
    [
        date_field("fecha_carga"),
        text("outcome"),
        integer("line_count"),
        amount("amount", 24),
    ],
    partition_by="year(fecha_carga)",
)


def stream_doctor_revenue(
    vouchers: DataFrame, staff: DataFrame, warehouse: Warehouse
) -> None:
    """Aggregate deduplicated vouchers into revenue per billing doctor and visit month, including late arrivals."""
    warehouse.create(MONTHLY_REVENUE)
    aggregations = {
        "vouchers": F.sum("vouchers"),
        "revenue": sum_or_zero("revenue"),
        "last_visit": F.max("last_visit"),
    }

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_totals = (
            append_deduplicated(
                warehouse, SEEN_VOUCHERS_TABLE, batch_df, "id_bono", load_id
            )
            .groupBy("rut_med", month_start("fecha_bono").alias("month_start"))
            .agg(
                F.count("*").alias("vouchers"),
                F.sum("costo").alias("revenue"),
                F.max("fecha_bono").alias("last_visit"),
            )
            .join(get_billing_doctors(staff).select("rut_med"), "rut_med")
        )
        merge_aggregates(
            warehouse,
            MONTHLY_REVENUE.name,
            batch_totals,
            ["rut_med", "month_start"],
            load_id,
            **aggregations
        )

    visits = vouchers.select("id_bono", "rut_med", "fecha_bono", "costo", "fecha_carga")
    process_available_batches(
        visits.dropna(subset=["rut_med", "fecha_bono"]),
        warehouse,
        MONTHLY_REVENUE.name,
        process_batch,
    )


def stream_open_vouchers(
    vouchers: DataFrame, payments: DataFrame, warehouse: Warehouse
) -> None:
    """Maintain the table of vouchers with no payment dated on or before their deadline.

    Each micro-batch is aggregated per voucher and appended to an event table partitioned by ID block.
    Affected vouchers are then recomputed from all their stored events. Unlike a stream-stream join, this
    needs no watermark, accepts a voucher and its payment in either order, and keeps no executor state.
    """
    warehouse.create(OPEN_VOUCHERS)
    events = union_by_name(
        [
            vouchers.select("id_bono", "pac_run", "fecha_bono", "costo").dropna(
                subset=["fecha_bono"]
            ),
            payments.filter(F.col("monto") > 0)
            .select("id_bono", "fecha_pago")
            .dropna(),
        ]
    )
    warehouse.create(
        TableSpec.like(
            VOUCHER_EVENTS_TABLE, events, filed_by=key_block_partition_expr("id_bono")
        )
    )
    partition_col = F.expr(warehouse.spec(VOUCHER_EVENTS_TABLE).filed_by)
    deadline = F.date_add("fecha_bono", PAYMENT_TERM_DAYS)

    def aggregate_by_voucher(df: DataFrame) -> DataFrame:
        detail_aggs = (
            F.max(column).alias(column) for column in ("pac_run", "fecha_bono", "costo")
        )
        return df.groupBy("id_bono").agg(
            *detail_aggs, F.min("fecha_pago").alias("fecha_pago")
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(VOUCHER_EVENTS_TABLE, aggregate_by_voucher(batch_df), load_id)
        row_count, partitions = batch_df.agg(
            F.count("*"), F.collect_set(partition_col)
        ).first()
        stored_events = prefilter_by_batch_keys(
            warehouse.read(VOUCHER_EVENTS_TABLE, partitions=partitions),
            batch_df,
            "id_bono",
            row_count,
        )
        updates_df = (
            aggregate_by_voucher(stored_events)
            .dropna(subset=["fecha_bono"])
            .withColumn("deadline", deadline)
        )
        upsert(
            warehouse,
            OPEN_VOUCHERS.name,
            updates_df,
            ["id_bono"],
            keep=~is_true(F.col("fecha_pago") <= deadline),
        )

    process_available_batches(events, warehouse, OPEN_VOUCHERS.name, process_batch)


def refresh_overdue_vouchers(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild the table of open vouchers past their deadline. Run daily, as vouchers become overdue without new data."""
    warehouse.replace(
        OVERDUE_VOUCHERS_TABLE,
        warehouse.read(OPEN_VOUCHERS.name).filter(F.col("deadline") < as_of),
    )


def stream_payments(
    payments: DataFrame, vouchers: DataFrame, warehouse: Warehouse
) -> None:
    """Load or quarantine payments, which must arrive in line order, and count validation outcomes per load date."""
    table = STREAMED_PAYMENTS.name
    warehouse.create(STREAMED_PAYMENTS)
    warehouse.create(PAYMENT_QUALITY)
    aggregations = {"line_count": F.sum("line_count"), "amount": sum_or_zero("amount")}

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_batch(
            warehouse,
            table,
            Batch(batch_df, "nro_linea"),
            load_id,
            {"bono_consulta": vouchers},
        )
        outcomes = union_by_name(
            [
                warehouse.read(table, load_id),
                warehouse.read(quarantine_table_name(table), load_id),
            ]
        ).select(
            "fecha_carga",
            F.coalesce(F.get(VIOLATIONS_COLUMN, 0), F.lit("accepted")).alias("outcome"),
            F.lit(1).alias("line_count"),
            F.col("monto").alias("amount"),
        )
        merge_aggregates(
            warehouse,
            PAYMENT_QUALITY.name,
            outcomes,
            ["fecha_carga", "outcome"],
            load_id,
            **aggregations
        )

    process_available_batches(payments, warehouse, PAYMENT_QUALITY.name, process_batch)


def run_doctor_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Process newly landed vouchers and return the updated monthly revenue per doctor."""
    warehouse = Warehouse(spark, warehouse_dir)
    vouchers = read_landing_stream(
        spark, landing_dir or data_dir, "bono_consulta", batch_bytes
    )
    stream_doctor_revenue(
        vouchers, read_extract(spark, data_dir, "empleado"), warehouse
    )
    return warehouse.read(MONTHLY_REVENUE.name)


def run_overdue_voucher_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    as_of: date | None = None,
) -> DataFrame:
    """Match newly landed vouchers and payments, and return the vouchers not paid within 30 days."""
    warehouse = Warehouse(spark, warehouse_dir)
    streams = (
        read_landing_stream(spark, landing_dir or data_dir, table, batch_bytes)
        for table in ("bono_consulta", "pago")
    )
    stream_open_vouchers(*streams, warehouse)
    refresh_overdue_vouchers(warehouse, as_of or get_run_date())
    return warehouse.read(OVERDUE_VOUCHERS_TABLE)


def run_payment_quality_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Validate newly landed payments and return the daily count of each validation outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    payments = read_landing_stream(spark, landing_dir or data_dir, "pago", batch_bytes)
    stream_payments(payments, read_extract(spark, data_dir, "bono_consulta"), warehouse)
    return warehouse.read(PAYMENT_QUALITY.name)
