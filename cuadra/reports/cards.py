"""Card issuer reports on clients and their purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import Band, in_any_band, apply_tier_rate
from cuadra.functions.columns import ascending
from cuadra.functions.dates import in_last_year, started_years
from cuadra.functions.masks import (
    SLASHED_DATE,
    grouped,
    money,
    format_national_id,
    format_numeric_date,
    right_align,
)
from cuadra.functions.numbers import rounded_mean
from cuadra.functions.text import (
    empty_as_null,
    spaced,
    starts_with_ignore_case,
    title_case,
)
from cuadra.operators.lineage import snapshot
from cuadra.operators.ordering import number_rows
from cuadra.policy import PURCHASE_TIERS, get_run_date
from cuadra.schema.fields import integer, text
from cuadra.schema.tables import TableSpec
from cuadra.sources.extracts import Extracts, get_code_lookup
from cuadra.sources.views import create_extract_alias
from cuadra.sources.warehouse import Warehouse

# Default client type and occupation filters for the recent clients report.
RECENT_CLIENT_TYPE = 10
RECENT_CLIENT_OCCUPATIONS = (13, 18)

# The card analysis covers branches whose address starts with this prefix.
ANALYSED_ADDRESS_PREFIX = "A"

CREDIT_INCREASE_TABLE = "clientes_cupo_compra"
CARD_ANALYSIS = TableSpec(
    "t_analisis_tarjetas",
    [
        integer("num_analisis"),
        integer("nro_tarjeta"),
        integer("total_cuotas"),
        integer("monto_total_transa"),
        text("fecha_transaccion"),
        text("direccion"),
        integer("monto_reajustado"),
    ],
)


def recent_clients(
    clients: DataFrame,
    catalog: DataFrame,
    client_type: int = RECENT_CLIENT_TYPE,
    occupations: Sequence[int] = RECENT_CLIENT_OCCUPATIONS,
) -> DataFrame:
    """Return clients of the given type and occupations who registered after the overall mean registration year.

    A global sort evaluates its input twice, first to sample the range partition boundaries, so the
    small filtered result is materialized before sorting.
    """
    registration_year = F.year("fecha_inscripcion")
    mean_year = clients.agg(rounded_mean(registration_year)).scalar()
    report_df = (
        clients.filter(
            (F.col("cod_tipo_cliente") == client_type)
            & F.col("cod_ocupacion").isin(*occupations)
        )
        .filter(registration_year > mean_year)
        .join(get_code_lookup(catalog, "ocupacion", "cod_ocupacion"), "cod_ocupacion")
        .select(
            "numrun",
            format_national_id(grouped("numrun", 8), "dvrun").alias("rut"),
            title_case(spaced("pnombre", "appaterno")).alias("name"),
            F.upper("nombre").alias("occupation"),
            right_align(format_numeric_date("fecha_inscripcion"), 20).alias("joined"),
            empty_as_null("direccion").alias("address"),
        )
    )
    return snapshot(report_df).orderBy("rut", "numrun")


def credit_increase(
    clients: DataFrame, cards: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return cards from any year whose available limit is at least the maximum among cards requested last year."""
    max_limit = (
        cards.filter(in_last_year("fecha_solic_tarjeta", as_of))
        .agg(F.max("cupo_disp_compra"))
        .scalar()
    )
    return (
        cards.filter(F.col("cupo_disp_compra") >= max_limit)
        .join(clients, "numrun")
        .join(
            get_code_lookup(catalog, "tipo_cliente", "cod_tipo_cliente"),
            "cod_tipo_cliente",
        )
        .select(
            "nro_tarjeta",
            right_align(format_national_id("numrun", F.upper("dvrun")), 15).alias(
                "rut"
            ),
            started_years("fecha_nacimiento", F.lit(as_of)).alias("age"),
            right_align(money("cupo_disp_compra", 8), 16).alias("available"),
            F.upper("nombre").alias("client_type"),
        )
    )


def reprice_purchases(
    purchases: DataFrame,
    catalog: DataFrame,
    prefix: str = ANALYSED_ADDRESS_PREFIX,
    tiers: Sequence[Band] = PURCHASE_TIERS,
) -> DataFrame:
    """Filter purchases by tier and branch address (`direccion`) prefix, and apply each tier's rate."""
    branches = (
        get_code_lookup(catalog, "sucursal", "id_sucursal")
        .filter(starts_with_ignore_case("nombre", prefix))
        .select("id_sucursal", title_case("nombre").alias("direccion"))
    )
    return (
        purchases.filter(in_any_band("monto_total_transaccion", tiers))
        .join(branches, "id_sucursal")
        .withColumn(
            "monto_reajustado", apply_tier_rate("monto_total_transaccion", tiers)
        )
    )


def card_transactions(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the repriced purchases in the `CARD_ANALYSIS` schema, numbered in card and amount order.

    The rows are materialized before the sort, which would otherwise scan, join and reprice the purchases twice.
    """
    repriced_df = reprice_purchases(purchases, catalog).select(
        "nro_tarjeta",
        F.col("total_cuotas_transaccion").alias("total_cuotas"),
        F.col("monto_total_transaccion").alias("monto_total_transa"),
        format_numeric_date("fecha_transaccion", SLASHED_DATE).alias(
            "fecha_transaccion"
        ),
        "direccion",
        "monto_reajustado",
    )
    sort_keys = [
        "nro_tarjeta",
        "monto_total_transa",
        "total_cuotas",
        "fecha_transaccion",
        "direccion",
    ]
    numbered_df = number_rows(
        snapshot(repriced_df),
        [ascending(column) for column in sort_keys],
        "num_analisis",
        has_copies=True,
    )
    return numbered_df.select(CARD_ANALYSIS.columns)


def append_card_transactions(
    extracts: Extracts, warehouse: Warehouse, load_id: str | None = None
) -> None:
    """Append card transactions to the append-only analysis table. Idempotent when `load_id` is given."""
    aliases = (
        create_extract_alias(extracts, table, warehouse.database())
        for table in ("transaccion", "catalogo")
    )
    purchases, catalog = map(extracts.spark.table, aliases)
    warehouse.create(CARD_ANALYSIS)
    if load_id:
        warehouse.claim_load(CARD_ANALYSIS.name, load_id, purchases)
    if not (load_id and warehouse.has_load(CARD_ANALYSIS.name, load_id)):
        warehouse.append(
            CARD_ANALYSIS.name, card_transactions(purchases, catalog), load_id
        )


def run_recent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recent clients report with the default client type and occupations."""
    extracts = Extracts(spark, data_dir)
    return recent_clients(extracts["persona"], extracts["catalogo"])


def run_credit_increase(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite the table of cards whose limit is at least last year's maximum and return it sorted by client age."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    report_df = credit_increase(
        extracts["persona"],
        extracts["tarjeta"],
        extracts["catalogo"],
        as_of or get_run_date(),
    )
    warehouse.replace(CREDIT_INCREASE_TABLE, report_df)
    return warehouse.read(CREDIT_INCREASE_TABLE).orderBy(
        ascending("age"), "nro_tarjeta"
    )


def run_card_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the numbered, repriced purchases to the analysis table and return it sorted by `num_analisis`."""
    warehouse = Warehouse(spark, warehouse_dir)
    append_card_transactions(Extracts(spark, data_dir), warehouse)
    return warehouse.read(CARD_ANALYSIS.name).orderBy("num_analisis")
