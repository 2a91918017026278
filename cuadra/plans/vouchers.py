"""Load vouchers incrementally, assign surrogate keys from a sequence, and publish a live revenue view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.joins import anti_join
from cuadra.operators.keys import KeySequence
from cuadra.plans.clinic_load import VOUCHERS
from cuadra.schema.fields import integer, small_integer
from cuadra.schema.tables import TableSpec
from cuadra.sources.catalog import define_view
from cuadra.sources.extracts import read_extract
from cuadra.sources.views import create_table_alias
from cuadra.sources.warehouse import Warehouse

# Start value and increment of the voucher key sequence.
FIRST_VOUCHER_KEY = 400
VOUCHER_KEY_STEP = 2

VOUCHER_SEQUENCE = "seq_bono"
NUMBERED_TABLE = "bono_numerado"
RENUMBERED_TABLE = "bono_renumerado"

VOUCHER_ALIAS = "syn_bono_consulta"
REVENUE_VIEW = "vw_ingresos_especialidad"
REVENUE_READINGS_TABLE = "lecturas_ingresos"
_REVENUE_QUERY = """
    SELECT year(fecha_bono) AS visit_year, esp_id, count(*) AS vouchers, sum(costo) AS revenue
    FROM {}
    GROUP BY year(fecha_bono), esp_id
"""


def append_with_surrogate_keys(
    warehouse: Warehouse, table: str, vouchers: DataFrame, load_number: int
) -> None:
    """Deduplicate a load's new vouchers and append them with surrogate keys assigned in `id_bono` order."""
    load_id = f"{table}-{load_number}"
    warehouse.create(
        TableSpec(
            table, [integer("sequence_key"), small_integer("load_no"), *VOUCHERS.fields]
        )
    )
    if not warehouse.has_load(table, load_id):
        sequence = KeySequence(warehouse, VOUCHER_SEQUENCE).create(
            FIRST_VOUCHER_KEY, VOUCHER_KEY_STEP
        )
        new_vouchers_df = anti_join(
            vouchers.distinct(), warehouse.read(table), "id_bono"
        )
        keyed_df = sequence.assign(
            new_vouchers_df, "sequence_key", ["id_bono"], load_id
        )
        warehouse.append(
            table, keyed_df.withColumn("load_no", F.lit(load_number)), load_id
        )


def publish_revenue_view(warehouse: Warehouse) -> tuple[str, str]:
    """Alias the voucher table, define a view of revenue by year and specialty over it, and return both names."""
    alias = create_table_alias(warehouse, VOUCHER_ALIAS, VOUCHERS.name)
    return alias, define_view(
        warehouse.spark,
        warehouse.database(),
        REVENUE_VIEW,
        _REVENUE_QUERY.format(alias),
    )


def append_vouchers(
    warehouse: Warehouse, vouchers: DataFrame, load: int | None = None
) -> None:
    """Append all rows whose `id_bono` is not yet in the voucher table, without deduplicating the batch."""
    load_number = warehouse.number_load(VOUCHERS.name, vouchers, load)
    warehouse.create(TableSpec(VOUCHERS.name, VOUCHERS.fields))
    warehouse.append(
        VOUCHERS.name,
        anti_join(vouchers, warehouse.read(VOUCHERS.name), "id_bono"),
        f"load-{load_number}",
    )


def run_voucher_numbering(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: int | None = None,
) -> DataFrame:
    """Assign surrogate keys to new vouchers and return every voucher's key."""
    warehouse = Warehouse(spark, warehouse_dir)
    vouchers = read_extract(spark, data_dir, "bono_consulta")
    append_with_surrogate_keys(
        warehouse,
        NUMBERED_TABLE,
        vouchers,
        warehouse.number_load(NUMBERED_TABLE, vouchers, load),
    )
    return warehouse.read(NUMBERED_TABLE).select("id_bono", "load_no", "sequence_key")


def run_live_revenue_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: int | None = None,
) -> DataFrame:
    """Append new vouchers and return the live revenue view, creating it if needed."""
    warehouse = Warehouse(spark, warehouse_dir)
    append_vouchers(warehouse, read_extract(spark, data_dir, "bono_consulta"), load)
    if not spark.catalog.tableExists(view := f"{warehouse.database()}.{REVENUE_VIEW}"):
        publish_revenue_view(warehouse)
    return spark.table(view)
