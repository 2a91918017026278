"""Lossless reading and writing of delimited text files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cuadra.functions.masks import DASHED_DATE
from cuadra.sources.folders import FileSystem

CORRUPT_RECORD_COLUMN = "malformed_record"

# Semicolon-delimited UTF-8 with a header row. Embedded quotes are doubled and whitespace is preserved.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": "true",
    "sep": ";",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write one file per partition to a new directory. Reading the files in name order preserves row order.

    `headers` selects the columns to write and maps each to its header name.
    """
    output_df = df.select(*headers).toDF(*headers.values()) if headers else df
    output_df.write.options(**CSV_OPTIONS, dateFormat=DASHED_DATE, quoteAll="true").csv(
        path
    )
    pad_part_numbers(FileSystem(df.sparkSession, path), path)


def pad_part_numbers(fs: FileSystem, path: str) -> None:
    """Zero-pad part file numbers to a uniform width if any exceeds Spark's five-digit padding."""
    if fs.last_name(f"{path}/part-{'[0-9]' * 6}*"):
        for name in fs.names(path):
            _, part_number, suffix = name.split("-", 2)
            fs.publish(
                f"{path}/{name}", f"{path}/part-{int(part_number):011d}-{suffix}"
            )


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read delimited files as string columns, failing the job if a header doesn't match `columns`.

    Records with too few or too many fields also have their raw text stored in `CORRUPT_RECORD_COLUMN`.
    Values may contain line breaks, so files aren't splittable: supply many files for parallelism.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, CORRUPT_RECORD_COLUMN)]
    )
    read_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **read_options).csv(path)
