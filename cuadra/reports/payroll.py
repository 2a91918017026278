"""Workshop payroll reports."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import ascending, desc_nulls_first
from cuadra.functions.numbers import multiply_exact
from cuadra.functions.text import empty_as_null, spaced
from cuadra.policy import RAISE_RANGE, RAISE_RATE
from cuadra.sources.extracts import read_extract

REBATE_TAX_LIMIT = 40_000
REBATED_TAX_SHARE = Decimal("0.8")


def tax_rebate(
    staff: DataFrame,
    tax_limit: int = REBATE_TAX_LIMIT,
    tax_share: Decimal = REBATED_TAX_SHARE,
) -> DataFrame:
    """Compute rebated tax and net salary for staff with a null manager bonus and tax below `tax_limit`.

    A bonus of zero still counts as a bonus. `tax_share` is the fraction of the tax that remains payable.
    """
    rebated_tax = multiply_exact("monto_impuestos", tax_share)
    return (
        staff.filter(F.isnull("bono_jefatura") & (F.col("monto_impuestos") < tax_limit))
        .orderBy(
            desc_nulls_first("monto_impuestos"),
            ascending(empty_as_null("apaterno")),
            "rut",
        )
        .select(
            "rut",
            spaced("pnombre", "apaterno").alias("name"),
            "sueldo",
            "monto_impuestos",
            rebated_tax.cast(_exact_product_type(tax_share)).alias("rebated_tax"),
            (F.col("sueldo") - rebated_tax)
            .cast(_exact_product_type(tax_share))
            .alias("net_salary"),
        )
    )


def salary_adjustment(
    staff: DataFrame,
    salary_range: tuple[int, int] = RAISE_RANGE,
    rate: Decimal = RAISE_RATE,
) -> DataFrame:
    """Compute the unrounded raise for staff who earn within `salary_range` or have no supervisor."""
    full_name = spaced("pnombre", "snombre", "apaterno")
    raise_amount = multiply_exact("sueldo", rate)
    return (
        staff.filter(
            F.col("sueldo").between(*salary_range) | F.isnull("rut_supervisor")
        )
        .select(
            "rut",
            full_name.alias("name"),
            "sueldo",
            raise_amount.cast(_exact_product_type(rate)).alias("raise_amount"),
            (F.col("sueldo") + raise_amount)
            .cast(_exact_product_type(rate))
            .alias("new_salary"),
        )
        .orderBy(ascending("sueldo"), desc_nulls_first("name"), "rut")
    )


def _exact_product_type(rate: Decimal) -> str:
    """Return the decimal type that holds an integer amount times `rate` without loss of precision."""
    scale = max(-Decimal(rate).as_tuple().exponent, 0)
    return f"decimal({20 + scale},{scale})"


def run_tax_rebate(
    spark: SparkSession, data_dir: str, tax_limit: int = REBATE_TAX_LIMIT
) -> DataFrame:
    """Report the 20% tax rebate for staff with no bonus and tax below the limit."""
    return tax_rebate(read_extract(spark, data_dir, "empleado"), tax_limit)


def run_salary_adjustment(
    spark: SparkSession, data_dir: str, rate: Decimal = RAISE_RATE
) -> DataFrame:
    """Report the general raise for staff in the middle salary range or without a supervisor."""
    return salary_adjustment(read_extract(spark, data_dir, "empleado"), rate=rate)
