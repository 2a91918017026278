"""Profile the extracts to help choose keys, required columns and table layouts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.joins import union_by_name
from cuadra.operators.sketches import find_hot_keys, profile_columns
from cuadra.session import run_concurrently
from cuadra.sources.extracts import Extracts

CARD_TABLES = ("persona", "tarjeta", "transaccion", "cuota")
JOIN_KEYS = ("cuota.nro_tarjeta", "transaccion.id_sucursal", "bono_consulta.rut_med")


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, missing value and approximate distinct counts for each column of the card tables."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        profile_columns(extracts[table]).select(F.lit(table).alias("source_table"), "*")
        for table in CARD_TABLES
    )


def run_heavy_join_keys(
    spark: SparkSession, data_dir: str, share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find hot card, branch and doctor join keys that account for at least `share` of the non-null values."""
    extracts = Extracts(spark, data_dir)

    def find_column_hot_keys(key_column: str) -> DataFrame:
        table, column = key_column.split(".")
        hot_keys = find_hot_keys(
            extracts[table], column, float(share)
        ).withColumnRenamed("key_rows", "estimated_rows")
        return hot_keys.select(F.lit(key_column).alias("key_column"), "*")

    return union_by_name(run_concurrently(spark, find_column_hot_keys, JOIN_KEYS))
