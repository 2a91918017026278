"""Print-ready notices for every card instalment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.masks import grouped, long_date, money, format_national_id
from cuadra.functions.text import spaced, text_or_default, title_case
from cuadra.operators.joins import salted_join
from cuadra.operators.lineage import snapshot
from cuadra.operators.sketches import find_frequent_values
from cuadra.sources.extracts import Extracts
from cuadra.sources.folders import make_scratch_path

UNDATED = "undated"


def build_instalment_notices(
    instalments: DataFrame, cards: DataFrame, people: DataFrame
) -> DataFrame:
    """Build one notice per distinct instalment of a known cardholder, with `due_year` as the partition column.

    Each cardholder's ID and name are formatted once, before the one-to-many join to instalments.
    The snapshot gives Spark size statistics for the small side of that join, which it can't
    estimate reliably from the output of another join.
    """
    cardholders = people.select(
        "numrun",
        format_national_id(grouped("numrun", 8), "dvrun").alias("rut"),
        title_case(spaced("pnombre", "snombre", "appaterno")).alias("name"),
    )
    card_recipients = snapshot(
        cards.join(cardholders, "numrun").select("nro_tarjeta", "rut", "name")
    )
    hot_keys = find_frequent_values(instalments, "nro_tarjeta")
    return salted_join(
        instalments.distinct(), card_recipients, "nro_tarjeta", hot_keys
    ).select(
        "nro_tarjeta",
        "nro_transaccion",
        "nro_cuota",
        "rut",
        "name",
        long_date("fecha_venc_cuota").alias("due_text"),
        money("valor_cuota", 7).alias("amount_text"),
        text_or_default(F.year("fecha_venc_cuota"), UNDATED).alias("due_year"),
    )


def run_instalment_notices(
    spark: SparkSession, data_dir: str, notices_dir: str | None = None
) -> DataFrame:
    """Write instalment notices to a new directory as Parquet, partitioned by due year, and read them back."""
    extracts = Extracts(spark, data_dir)
    output_dir = notices_dir or make_scratch_path(spark, "notices")
    notices = build_instalment_notices(
        extracts["cuota"], extracts["tarjeta"], extracts["persona"]
    )
    notices.write.partitionBy("due_year").parquet(output_dir)
    return spark.read.schema(notices.schema).parquet(output_dir).drop("due_year")
