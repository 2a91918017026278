"""Maintain the workshop's price list and compute order totals from service lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.numbers import widen_to_decimal
from cuadra.operators.checks import nullify_empty_strings
from cuadra.operators.evolution import backfill_from_parent
from cuadra.operators.joins import with_totals
from cuadra.operators.keys import KeySequence
from cuadra.operators.lineage import snapshot
from cuadra.operators.loading import quarantine_table_name
from cuadra.operators.ordering import keep_first_per_key
from cuadra.operators.validation import VIOLATIONS_COLUMN
from cuadra.plans.workshop import BRANCHES, SERVICES
from cuadra.policy import ORDER_KEY
from cuadra.sources.extracts import Extracts, get_catalog_entries
from cuadra.sources.warehouse import Warehouse

ORDER_COSTS_TABLE = "costo_mantencion"


def upsert_prices(warehouse: Warehouse, prices: DataFrame) -> None:
    """Upsert service prices (`codigo`, `nombre`, `costo`), generating surrogate keys only for new services."""
    table, identity = SERVICES.name, SERVICES.identity
    warehouse.create(SERVICES)
    existing = warehouse.read(table)
    load_id = f"prices-{warehouse.number_load(table, prices)}"
    updates = prices.join(existing.select("codigo", identity.column), "codigo")
    services = existing.join(prices, "codigo", "left_anti").unionByName(updates)
    if not (inserts := prices.join(existing, "codigo", "left_anti")).isEmpty():
        sequence = KeySequence(warehouse, table).create(identity.start, identity.step)
        services = services.unionByName(
            sequence.assign(inserts, identity.column, ["codigo"], load_id)
        )
    warehouse.refresh(table, services)


def compute_order_costs(
    extracts: Extracts, warehouse: Warehouse, prices: DataFrame
) -> DataFrame:
    """Store the branches and the price list, then overwrite and return the order totals table.

    A line's missing branch is backfilled when exactly one order has its order number. Lines that match
    no order are quarantined. Lines are deduplicated by order and service, keeping the first. A line
    counts as priced when both the service cost and the line quantity are non-null.
    """
    branches = nullify_empty_strings(
        get_catalog_entries(extracts["catalogo"], "taller"), ["sigla", "nombre"]
    ).dropna(subset="sigla")
    warehouse.create(
        BRANCHES,
        keep_first_per_key(branches, ["sigla"], "codigo").select("sigla", "nombre"),
    )
    upsert_prices(warehouse, prices)

    orders = (
        nullify_empty_strings(extracts["mantencion"], ORDER_KEY)
        .select(*ORDER_KEY)
        .dropna()
        .distinct()
    )
    lines = extracts["detalle_servicio"].withColumn(
        "num_mantencion", F.col("mantencion_num")
    )
    backfilled_lines = snapshot(
        backfill_from_parent(lines, orders, ["num_mantencion"], "cod_sucursal")
    )
    is_matched = F.col("status").isin("kept", "filled")
    unmatched_lines = backfilled_lines.filter(~is_matched).select(
        *extracts["detalle_servicio"].columns,
        F.array("status").alias(VIOLATIONS_COLUMN),
    )
    warehouse.replace(quarantine_table_name(ORDER_COSTS_TABLE), unmatched_lines)

    matched_lines = backfilled_lines.filter(is_matched).select(
        *ORDER_KEY, F.col("cod_servicio").alias("codigo"), "nro_linea", "cantidad"
    )
    lines_with_prices = keep_first_per_key(matched_lines, [*ORDER_KEY, "codigo"]).join(
        warehouse.read(SERVICES.name), "codigo", "left"
    )
    line_cost = widen_to_decimal("cantidad") * F.col("costo")
    totals = with_totals(
        orders,
        lines_with_prices,
        ORDER_KEY,
        priced_lines=F.count(line_cost),
        unpriced_lines=F.count_if(line_cost.isNull()),
        order_cost=F.sum(line_cost).cast("bigint"),
    )
    warehouse.replace(ORDER_COSTS_TABLE, totals)
    return warehouse.read(ORDER_COSTS_TABLE)


def run_order_costs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load service prices from the `tarifa` extract and compute each order's total from its service lines."""
    extracts = Extracts(spark, data_dir)
    return compute_order_costs(
        extracts, Warehouse(spark, warehouse_dir), extracts["tarifa"]
    )
