"""Bucketing and clustering in place of indexes, for shuffle-free joins and file skipping."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.ordering import range_partition_and_sort
from cuadra.operators.sketches import find_hot_keys
from cuadra.schema.tables import SchemaError
from cuadra.sources.catalog import quote_identifier, quote_literal
from cuadra.sources.folders import FileSystem, generate_unique_name
from cuadra.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 512 * 2**20
MAX_BUCKETS = 100_000

_HOT_KEY_COLUMN = "heavy_key"
_MIN_HOT_KEY_SHARE = 0.0002
_MAX_UNSKEWED_SHARE = 0.05


def estimate_partition_count(spark: SparkSession, path: str) -> int:
    """Estimate the bucket or range count for the data at a path, aiming for full-sized files and a task per core."""
    count_by_size = math.ceil(FileSystem(spark, path).size(path) / TARGET_FILE_BYTES)
    return min(max(count_by_size, spark.sparkContext.defaultParallelism), MAX_BUCKETS)


@dataclass(frozen=True)
class BucketedTable:
    """A catalog table bucketed by a key, with the rows of hot keys in a separate partition.

    `part_queries` split the rows into parts with disjoint keys: aggregate or join each separately and union
    the results. The first part uses a bucketed scan. The second, present only if there are hot keys, is read
    as plain files, so that a hot key is spread over many tasks instead of overloading its bucket's single task.
    """

    spark: SparkSession
    name: str
    part_queries: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read all rows with a bucketed scan. Use `parts` instead if the key may be skewed."""
        return self.spark.table(self.name).drop(_HOT_KEY_COLUMN)

    def parts(self) -> list[DataFrame]:
        """Return one DataFrame per query in `part_queries`."""
        return [self.spark.sql(query) for query in self.part_queries]


def store_bucketed(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    key: str,
    buckets: int,
    unique: bool = False,
    sort_by: str | None = None,
) -> BucketedTable:
    """Write rows bucketed by a key. Tables with the same bucket count join without a shuffle.

    Buckets are sorted by the key, or by `sort_by` so that filters on it can skip data using Parquet statistics.
    Set `unique` if the key is unique, to skip hot key detection. The table name resolves to the previous
    version until the new one is fully written.
    """
    hot_share = min(max(1 / buckets, _MIN_HOT_KEY_SHARE), _MAX_UNSKEWED_SHARE)
    hot_keys = (
        []
        if unique
        else [row.key_value for row in find_hot_keys(rows, key, hot_share).collect()]
    )
    flagged = rows.withColumn(
        _HOT_KEY_COLUMN, (F.isnull(key) | F.col(key).isin(hot_keys)).cast("int")
    )
    # Shuffle each bucket to one task to write one file per bucket; rebalancing splits the large ones.
    rebalanced = flagged.withColumn(
        "_bucket", F.pmod(F.hash(key), F.lit(buckets))
    ).hint("rebalance", "_bucket")
    version = generate_unique_name(table).replace("-", "_")
    writer = (
        rebalanced.drop("_bucket")
        .write.partitionBy(_HOT_KEY_COLUMN)
        .bucketBy(buckets, key)
        .sortBy(sort_by or key)
    )
    writer.saveAsTable(
        f"{warehouse.database()}.{version}",
        format="parquet",
        path=warehouse.path("_bucketed", version),
    )
    layout = {
        "copy": version,
        "columns": rows.schema.toNullable().toDDL(),
        "key": key,
        "sort_by": sort_by or key,
    }
    warehouse.record(table, "buckets").write(layout | {"buckets": buckets})
    return open_bucketed_table(warehouse, table)


def open_bucketed_table(warehouse: Warehouse, table: str) -> BucketedTable:
    """Open the latest version of a bucketed table, registering it in this application's catalog if needed."""
    if (layout := warehouse.record(table, "buckets").read()) is None:
        raise SchemaError(f"there is no bucketed table {table} in {warehouse.root}")
    spark = warehouse.spark
    name = f"{warehouse.database()}.{layout['copy']}"
    location = warehouse.path("_bucketed", layout["copy"])
    if not spark.catalog.tableExists(name):
        spark.sql(f"""
            CREATE TABLE {name} ({layout["columns"]}, {_HOT_KEY_COLUMN} int) USING parquet PARTITIONED BY ({_HOT_KEY_COLUMN})
            CLUSTERED BY ({quote_identifier(layout["key"])}) SORTED BY ({quote_identifier(layout["sort_by"])})
            INTO {layout["buckets"]} BUCKETS LOCATION {quote_literal(location)}
        """)
        spark.catalog.recoverPartitions(name)
    part_queries = [
        f"SELECT * EXCEPT ({_HOT_KEY_COLUMN}) FROM {name} WHERE {_HOT_KEY_COLUMN} = 0"
    ]
    if warehouse.files.exists(hot_key_path := f"{location}/{_HOT_KEY_COLUMN}=1"):
        unbucketed_ddl = f"({layout['columns']}) USING parquet LOCATION {quote_literal(hot_key_path)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_heavy {unbucketed_ddl}")
        part_queries.append(f"SELECT * FROM {name}_heavy")
    return BucketedTable(spark, name, tuple(part_queries))


def store_clustered(
    warehouse: Warehouse, table: str, rows: DataFrame, column: str, files: int
) -> None:
    """Write rows to sorted files whose ranges of `column` overlap only at their boundaries, if at all.

    Range and prefix filters can then skip files using Parquet statistics. A value that spans more than
    one file is split by input partition.
    """
    warehouse.replace(table, range_partition_and_sort(rows, [column], files))
