"""Helpers for reading landing directories as streams and processing all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources.extracts import SCHEMAS
from cuadra.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 16 * 2**30


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files at or under `<landing_dir>/<table>.parquet` using the extract's schema.

    Each file is read once, oldest first, in micro-batches of at most `batch_bytes` (or a single larger file).
    Files must appear atomically and be immutable.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.options(recursiveFileLookup="true", maxFileAge="36500d")
    # Use a glob so the path can be a directory, a single file, or not exist yet.
    return reader.parquet(f"{landing_dir}/{{{table}}}.parquet")


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `process_batch(batch_df, load_id)` for each available micro-batch, then stop.

    The checkpoint is stored in the warehouse alongside the tables. On restart, Spark replays the
    unfinished micro-batch with the same load ID, and tables that already committed it skip it.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{stream_name}-{batch_id}")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=warehouse.path("_progress", stream_name)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
