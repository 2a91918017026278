"""Build small DataFrames from Python literals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: str | Sequence[str]
) -> DataFrame:
    """Create a DataFrame from `rows`, given a DDL schema or column names (with types inferred from the values).

    The values are embedded in the query plan as literals, so unlike `createDataFrame` this starts no Python workers.
    """
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    single_row_df = spark.range(1, numPartitions=1)
    if isinstance(columns, str):
        return single_row_df.select(
            F.inline(row_structs.cast(ArrayType(StructType.fromDDL(columns))))
        )
    return single_row_df.select(F.inline(row_structs)).toDF(*columns)
