"""Workshop analyses: order turnaround time and team payroll per supervisor."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import month_start, parse_date
from cuadra.functions.numbers import (
    zero_if_null,
    sum_or_zero,
    multiply_exact,
    widen_to_decimal,
)
from cuadra.operators.checks import nullify_empty_strings
from cuadra.operators.hierarchy import sum_descendants
from cuadra.policy import ORDER_KEY, RAISE_RANGE, RAISE_RATE
from cuadra.sources.extracts import Extracts, read_extract


def compute_turnaround(order_lines: DataFrame, service_lines: DataFrame) -> DataFrame:
    """Compute order, delivery and service counts and mean turnaround days per branch and entry month.

    Only the latest line of each order is used. The order is dropped if that line has no parseable entry date.
    """
    orders = (
        nullify_empty_strings(order_lines, ORDER_KEY)
        .dropna(subset=ORDER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(
            F.max_by(
                F.struct("fecha_ingreso", "fecha_salida", "estado"), "nro_linea"
            ).alias("last")
        )
        .withColumn("entered", parse_date("last.fecha_ingreso"))
        .dropna(subset=["entered"])
    )
    service_counts = (
        service_lines.withColumnRenamed("mantencion_num", "num_mantencion")
        .groupBy(*ORDER_KEY)
        .agg(F.count_distinct("cod_servicio").alias("services"))
    )
    elapsed_days = F.datediff(parse_date("last.fecha_salida"), "entered")
    days_to_deliver = F.when(
        (F.col("last.estado") == "Entregado") & (elapsed_days >= 0), elapsed_days
    )
    return (
        orders.join(service_counts, list(ORDER_KEY), "left")
        .withColumn("days", days_to_deliver)
        .groupBy("cod_sucursal", month_start("entered").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("days").alias("delivered"),
            F.avg("days").alias("mean_days"),
            sum_or_zero("services").alias("services"),
        )
    )


def compute_team_payroll(
    employees: DataFrame,
    salary_range: tuple[int, int] = RAISE_RANGE,
    rate: Decimal = RAISE_RATE,
) -> DataFrame:
    """Roll up headcount, payroll and the cost of the general raise over each supervisor's direct and indirect reports."""
    salary = F.col("sueldo")
    edges = employees.select(
        F.col("rut").alias("node"),
        F.col("rut_supervisor").alias("parent"),
        widen_to_decimal(F.lit(1)).alias("people"),
        widen_to_decimal(zero_if_null(salary)).alias("pay"),
        widen_to_decimal(
            F.when(salary.between(*salary_range), salary).otherwise(0)
        ).alias("raised_pay"),
    )
    direct_report_counts = (
        edges.filter("node != parent").groupBy(F.col("parent").alias("node")).count()
    )
    return (
        sum_descendants(edges, ["people", "pay", "raised_pay"])
        .join(direct_report_counts, "node")
        .select(
            F.col("node").alias("rut"),
            F.col("people").cast("bigint").alias("team_size"),
            F.col("count").alias("direct_reports"),
            F.col("pay").cast("bigint").alias("payroll"),
            multiply_exact(widen_to_decimal("raised_pay"), rate)
            .cast("decimal(24,2)")
            .alias("raise_cost"),
        )
    )


def run_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, deliveries, turnaround days and services per workshop branch and month."""
    extracts = Extracts(spark, data_dir)
    return compute_turnaround(extracts["mantencion"], extracts["detalle_servicio"])


def run_team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, payroll and raise cost for each supervisor's direct and indirect reports."""
    return compute_team_payroll(read_extract(spark, data_dir, "empleado"))
