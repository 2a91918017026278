"""Export each prescription as a denormalized JSON record, for systems that can't join the pharmacy tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.analysis.pharmacy import doses
from cuadra.functions.numbers import zero_if_null
from cuadra.functions.text import empty_as_null
from cuadra.operators.checks import nullify_empty_strings
from cuadra.operators.joins import lookup_join
from cuadra.operators.ordering import keep_first_per_key
from cuadra.sources.extracts import Extracts, get_code_lookup
from cuadra.sources.folders import make_scratch_path

RECORD_SCHEMA = """
    id_receta bigint, fecha_emision date, fecha_vencimiento date, observaciones string, diagnosis string,
    patient struct<rut_pac: bigint, pnombre: string, appaterno: string, region: string>,
    doses array<struct<
        id_medicamento: bigint, nombre: string, precio_unitario: decimal(10,2),
        unidades_medicamento: bigint, frecuencia_dosis: string, dias_tratamiento: bigint
    >>,
    payments array<struct<id_pago: bigint, fecha_pago: date, monto: decimal(10,2), metodo_pago: string>>
"""
_DOSE_COLUMNS = ("unidades_medicamento", "frecuencia_dosis", "dias_tratamiento")
_PAYMENT_COLUMNS = ("id_pago", "fecha_pago", "monto", "metodo_pago")


def build_prescription_records(
    prescriptions: DataFrame,
    feed: DataFrame,
    medicines: DataFrame,
    people: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Build one `RECORD_SCHEMA` row per prescription. Duplicate keys keep the first row; unmatched lookups are null."""
    codes = keep_first_per_key(catalog, ["lista", "codigo"])
    districts = codes.filter(F.col("lista") == "comuna").select(
        F.col("codigo").alias("cod_comuna"), "id_region"
    )
    district_regions = districts.join(
        get_code_lookup(codes, "region", "id_region", "region"), "id_region"
    )
    patients = people.withColumnRenamed("numrun", "rut_pac").join(
        district_regions, "cod_comuna", "left"
    )

    def collect_structs(df: DataFrame, output_column: str, *fields: str) -> DataFrame:
        return df.groupBy("id_receta").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(output_column)
        )

    priced_doses = lookup_join(doses(feed, *_DOSE_COLUMNS), medicines, "id_medicamento")
    payments = feed.filter("tipo = 'pago_receta' AND id_pago IS NOT NULL").select(
        "nro_linea", "id_receta", *_PAYMENT_COLUMNS
    )
    return (
        lookup_join(prescriptions, patients, "rut_pac")
        .join(
            get_code_lookup(codes, "diagnostico", "id_diagnostico", "diagnosis"),
            "id_diagnostico",
            "left",
        )
        .join(
            collect_structs(
                priced_doses,
                "doses",
                "id_medicamento",
                "nombre",
                "precio_unitario",
                *_DOSE_COLUMNS,
            ),
            "id_receta",
            "left",
        )
        .join(
            collect_structs(
                keep_first_per_key(payments, ["id_pago"]), "payments", *_PAYMENT_COLUMNS
            ),
            "id_receta",
            "left",
        )
        .select(
            *(
                "id_receta",
                "fecha_emision",
                "fecha_vencimiento",
                "observaciones",
                "diagnosis",
            ),
            F.struct("rut_pac", "pnombre", "appaterno", "region").alias("patient"),
            *(
                F.coalesce(column, F.array()).alias(column)
                for column in ("doses", "payments")
            ),
        )
    )


def compute_record_totals(records: DataFrame) -> DataFrame:
    """Return each record's comma-separated medicine IDs, total dose cost and total amount paid."""

    def sum_array(amounts: Column, data_type: str) -> Column:
        return F.aggregate(
            amounts,
            F.lit(0).cast(data_type),
            lambda acc, amount: (acc + zero_if_null(amount)).cast(data_type),
        )

    dose_costs = F.transform(
        "doses", lambda dose: dose.unidades_medicamento * dose.precio_unitario
    )
    return records.select(
        *("id_receta", "observaciones", "diagnosis", "patient.region"),
        empty_as_null(
            F.array_join(F.col("doses.id_medicamento").cast("array<string>"), ",")
        ).alias("medicines"),
        sum_array(dose_costs, "decimal(38,2)").alias("billed"),
        sum_array(F.col("payments.monto"), "decimal(24,2)").alias("paid"),
    )


def run_prescription_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export prescriptions to a new directory as nested JSON, then read them back and return their totals."""
    extracts = Extracts(spark, data_dir)
    output_dir = export_dir or make_scratch_path(spark, "prescriptions")
    source_dfs = (
        extracts[name]
        for name in (
            "receta",
            "carga_receta",
            "medicamento",
            "persona",
            "catalogo_receta",
        )
    )
    build_prescription_records(
        *(nullify_empty_strings(df, df.columns) for df in source_dfs)
    ).write.json(output_dir)
    return compute_record_totals(
        spark.read.schema(RECORD_SCHEMA).json(output_dir, mode="FAILFAST")
    )
