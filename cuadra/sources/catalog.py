"""Register Parquet directories in the Spark catalog as views that are visible to all sessions and copy no data."""

import threading
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark replaces a view by dropping it first, so concurrent jobs must serialize their catalog updates.
catalog_lock = threading.RLock()


def quote_identifier(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def define_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """Create or replace a non-materialized view and return its qualified name."""
    view = f"{database}.{quote_identifier(name)}"
    with catalog_lock:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return view


def register_path_view(
    spark: SparkSession, database: str, name: str, path: str, schema: StructType
) -> str:
    """Register a view over the files currently at `path` and return its qualified name.

    Each session caches the file listings of tables it has read, but resolves views on every query. The view
    therefore selects from an external table that gets a new name on each call. Dropping that table deletes no files.
    """
    prefix = f"{name}__files_"
    with catalog_lock:
        stale_tables = spark.sql(
            f"SHOW TABLES IN {database} LIKE {quote_literal(prefix + '*')}"
        ).collect()
        external_table = f"{database}.{quote_identifier(prefix + uuid.uuid4().hex)}"
        spark.sql(f"""
            CREATE TABLE {external_table} ({schema.toNullable().toDDL()})
            USING parquet OPTIONS (path {quote_literal(path)}, recursiveFileLookup 'true')
        """)
        view = define_view(spark, database, name, f"SELECT * FROM {external_table}")
        for table in stale_tables:
            spark.sql(f"DROP TABLE {database}.{quote_identifier(table.tableName)}")
    return view


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view or alias if it exists, leaving the underlying tables intact."""
    spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:name)", args={"name": name})
