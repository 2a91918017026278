"""Split an extract into loads by load date, and compute control totals for published outputs."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName
from cuadra.functions.numbers import sum_or_zero


def split_into_yearly_loads(
    df: DataFrame, as_of: date, num_loads: int
) -> list[DataFrame]:
    """Split `df` by `fecha_carga` into `num_loads` loads: a historical one, then one per year through `as_of.year`."""
    load_date = F.col("fecha_carga")
    boundaries = [
        date(year, 1, 1) for year in range(as_of.year - num_loads + 2, as_of.year + 1)
    ]
    loads = []
    for start, end in pairwise([None, *boundaries, None]):
        load_df = df if start is None else df.filter(load_date >= start)
        loads.append(load_df if end is None else load_df.filter(load_date < end))
    return loads


def compute_control_total(
    output_name: str, df: DataFrame, amount_column: ColumnOrName
) -> DataFrame:
    """Return a single row with the output's name, row count and total amount."""
    return df.agg(
        F.lit(output_name).alias("output_name"),
        F.count("*").alias("row_count"),
        sum_or_zero(amount_column).alias("amount"),
    )
