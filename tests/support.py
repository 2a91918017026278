"""Helpers shared by the tests: small tables, comparison with DuckDB, and simulated stops."""

import math
import os
import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadra.sources.extracts import SCHEMAS
from cuadra.sources.folders import FileSystem
from cuadra.sources.warehouse import Warehouse

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    column_names = _arrow_schema(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(column_names) for record in records)
    return pa.Table.from_pylist(records, _arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples, or dicts that may omit null columns. `schema` is DDL or an extract name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_arrow_table(schema, rows), StructType.fromDDL(schema))


def write_extracts(folder: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write every extract to `folder` as Parquet. Tables that aren't provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder: Path, table: str, rows: Sequence[tuple | dict]) -> None:
    """Add one Parquet file to an extract's landing directory."""
    (landing_dir := folder / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        _arrow_table(SCHEMAS[table], rows),
        landing_dir / f"{len(os.listdir(landing_dir))}.parquet",
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(rows: DataFrame | Sequence[tuple]) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparison."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB's result, including row order if the query ends with `ORDER BY`."""
    expected = connect_duckdb(folder).sql(sql)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower().replace(" ", ""))
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = _normalize_rows(collect_rows(df))
    expected_rows = _normalize_rows(expected.fetchall())
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"in {folder}: surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"
    if sql.strip().splitlines()[-1].startswith("ORDER BY"):
        assert all(
            left == right for left, right in zip(actual_rows, expected_rows)
        ), f"in {folder}: another order"


def _normalize_rows(rows: Sequence[tuple]) -> list[tuple]:
    def round_float(value: object) -> object:
        return (
            float(f"{value:.12g}")
            if isinstance(value, float) and math.isfinite(value)
            else value
        )

    return [tuple(map(round_float, row)) for row in rows]


def assert_scalable(df: DataFrame) -> DataFrame:
    """Assert that the plan has no nested-loop or Cartesian join, Python UDF or unpartitioned window; return `df`."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        r"NestedLoop|CartesianProduct|Python|Sort .*\n.*Exchange SinglePartition", plan
    ), plan
    return df


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        total += (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
    return total


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return a DataFrame with the same rows, and a function that reports how many have been read from it so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.coalesce(1).mapInArrow(count_rows, df.schema), lambda: rows_read.value


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def uri_to_path(uri: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(urlparse(uri).path)


def list_table_files(warehouse: Warehouse, table: str) -> set[str]:
    """Return the Parquet files in the current version of a table."""
    return set(warehouse.read(table).inputFiles())


def run_with_injected_failures(
    job: Callable[[], DataFrame], only: str = ""
) -> tuple[DataFrame, int]:
    """Retry a job until it succeeds, failing once before each publish step whose target path contains `only`.

    Returns the result of the successful run and the number of injected failures.
    """
    original_publish = FileSystem.publish
    failed_steps = set()
    lock = threading.Lock()

    def fail_once_then_publish(fs: FileSystem, staged: str, target: str) -> None:
        content = fs.read_json(staged) if staged.endswith(".json") else ""
        step = re.sub(r"[0-9a-f]{32}|[0-9]{8}\.json", "", f"{target} {content}")
        with lock:
            if only in target and step not in failed_steps:
                failed_steps.add(step)
                raise RuntimeError("simulated stop")
        original_publish(fs, staged, target)

    with mock.patch.object(FileSystem, "publish", fail_once_then_publish):
        while True:
            try:
                return job(), len(failed_steps)
            except Exception as error:
                if "simulated stop" not in str(error):
                    raise


def job_name(value: object) -> str:
    """Return a short pytest ID for a job parameter, or an empty string for the accompanying SQL."""
    return value.__name__.removeprefix("run_") if isinstance(value, Callable) else ""
