"""Streaming jobs for card purchases: repricing and monthly credit limit alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from cuadra.functions.dates import month_start
from cuadra.operators.joins import prefilter_by_batch_keys, salted_join
from cuadra.operators.merging import append_deduplicated, upsert
from cuadra.operators.ordering import with_running_total
from cuadra.operators.sketches import find_frequent_values
from cuadra.reports.cards import reprice_purchases
from cuadra.schema.fields import date_field, integer
from cuadra.schema.tables import TableSpec, month_partition_expr
from cuadra.sources.extracts import read_extract
from cuadra.sources.warehouse import Warehouse
from cuadra.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_landing_stream,
)

CARD_BUCKETS = 2
MAX_TRACKED_HOT_CARDS = 200

_CARD_MONTH_KEYS = ["nro_tarjeta", "month_start"]

REPRICED_PURCHASES = TableSpec(
    "repriced_purchases",
    [
        integer("nro_transaccion"),
        integer("nro_tarjeta"),
        StructField("fecha_transaccion", TimestampNTZType()),
        integer("id_sucursal"),
        integer("monto_total_transaccion"),
        integer("monto_reajustado"),
        date_field("fecha_carga"),
    ],
)
SPENDING_TABLE = "card_spending"
LIMIT_ALERTS = TableSpec(
    "limit_alerts",
    [
        integer("nro_tarjeta"),
        date_field("month_start"),
        integer("nro_transaccion"),
        StructField("crossed_at", TimestampNTZType()),
        integer("spent_then"),
        integer("month_total"),
    ],
)


def stream_repriced_purchases(
    purchases: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> None:
    """Reprice the stream's in-scope purchases and append each one exactly once."""
    table = REPRICED_PURCHASES.name
    warehouse.create(REPRICED_PURCHASES)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        repriced_df = reprice_purchases(batch_df, catalog).select(
            REPRICED_PURCHASES.columns
        )
        append_deduplicated(warehouse, table, repriced_df, "nro_transaccion", load_id)

    process_available_batches(purchases, warehouse, table, process_batch)


def find_limit_breaches(spending: DataFrame) -> DataFrame:
    """Return the first purchase per card and month whose running total exceeds `cupo_disp_compra`, or nulls if none."""
    order_cols = ["fecha_transaccion", "nro_transaccion"]
    running_totals = with_running_total(
        spending, _CARD_MONTH_KEYS, order_cols, "monto_total_transaccion", "spent"
    )
    first_breach = F.min(
        F.when(
            F.col("spent") > F.col("cupo_disp_compra"), F.struct(*order_cols, "spent")
        )
    )
    return running_totals.groupBy(_CARD_MONTH_KEYS).agg(
        first_breach["nro_transaccion"].alias("nro_transaccion"),
        first_breach["fecha_transaccion"].alias("crossed_at"),
        first_breach["spent"].alias("spent_then"),
        F.sum("monto_total_transaccion").alias("month_total"),
    )


def stream_limit_alerts(
    purchases: DataFrame,
    cards: DataFrame,
    warehouse: Warehouse,
    card_buckets: int = CARD_BUCKETS,
) -> None:
    """Upsert limit alerts, recomputing only the (card, month) pairs affected by each micro-batch.

    Purchases are ordered by event time, so a late purchase can change an alert and a late refund can
    delete one. Spending and alerts are partitioned by month and card hash bucket, with `card_buckets`
    fixed by the first run. Each micro-batch reads only the partitions its purchases belong to.
    """
    partition_expr = f"{month_partition_expr('month_start')} * {card_buckets}L + pmod(hash(nro_tarjeta), {card_buckets})"
    warehouse.create(replace(LIMIT_ALERTS, partition_by=partition_expr))
    partition_expr = warehouse.spec(LIMIT_ALERTS.name).partition_by
    limits = cards.select("nro_tarjeta", "cupo_disp_compra").dropna()
    columns = [
        "nro_transaccion",
        "nro_tarjeta",
        "fecha_transaccion",
        "monto_total_transaccion",
        "fecha_carga",
    ]

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_df = append_deduplicated(
            warehouse,
            SPENDING_TABLE,
            batch_df,
            "nro_transaccion",
            load_id,
            partition_expr,
        )
        row_count, partitions = new_df.agg(
            F.count("*"), F.collect_set(F.expr(partition_expr))
        ).first()
        stored_spending = prefilter_by_batch_keys(
            warehouse.read(SPENDING_TABLE, partitions=partitions),
            new_df,
            _CARD_MONTH_KEYS,
            row_count,
        )
        affected_card_months = (
            new_df.select(_CARD_MONTH_KEYS).distinct().join(limits, "nro_tarjeta")
        )
        breaches = find_limit_breaches(
            salted_join(
                stored_spending,
                affected_card_months,
                _CARD_MONTH_KEYS,
                _find_hot_cards(warehouse, new_df),
            )
        )
        upsert(
            warehouse,
            LIMIT_ALERTS.name,
            breaches,
            _CARD_MONTH_KEYS,
            keep=F.isnotnull("crossed_at"),
        )

    spending = (
        purchases.select(columns)
        .dropna()
        .withColumn("month_start", month_start("fecha_transaccion"))
    )
    process_available_batches(spending, warehouse, LIMIT_ALERTS.name, process_batch)


def _find_hot_cards(warehouse: Warehouse, batch_df: DataFrame) -> list[int]:
    """Update and return the cards that are hot keys in this or recent batches, without scanning stored spending."""
    hot_cards_doc = warehouse.record(SPENDING_TABLE, "hot_cards")
    previous_hot_cards = (hot_cards_doc.read() or {}).get("cards", [])
    hot_cards = list(
        dict.fromkeys(
            find_frequent_values(batch_df, "nro_tarjeta") + previous_hot_cards
        )
    )[:MAX_TRACKED_HOT_CARDS]
    hot_cards_doc.write({"cards": hot_cards})
    return hot_cards


def run_repricing_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Process newly landed purchases and return the updated repriced purchases table."""
    warehouse = Warehouse(spark, warehouse_dir)
    purchases = read_landing_stream(
        spark, landing_dir or data_dir, "transaccion", batch_bytes
    )
    stream_repriced_purchases(
        purchases, read_extract(spark, data_dir, "catalogo"), warehouse
    )
    return warehouse.read(REPRICED_PURCHASES.name).drop("fecha_carga")


def run_limit_alert_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    card_buckets: int = CARD_BUCKETS,
) -> DataFrame:
    """Process newly landed purchases and return the updated table of monthly limit alerts."""
    warehouse = Warehouse(spark, warehouse_dir)
    purchases = read_landing_stream(
        spark, landing_dir or data_dir, "transaccion", batch_bytes
    )
    stream_limit_alerts(
        purchases, read_extract(spark, data_dir, "tarjeta"), warehouse, card_buckets
    )
    return warehouse.read(LIMIT_ALERTS.name)
