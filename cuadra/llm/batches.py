"""Helpers for running vectorised Python over Arrow batches, a few megabytes at a time."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import cuadra
from cuadra.sources.folders import FileSystem, make_scratch_path

# An in-flight batch is held off-heap in the executor and again in the Python worker, so Spark's default is costly.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays are tens of times larger than their input text, so batches are sliced to this size.
SLICE_BYTES = 1 << 20
# Minimum size counted per row, so that a slice of empty texts is also bounded.
ROW_BYTES = 256

_prepared_contexts = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size, unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    package_dir = Path(cuadra.__file__).parent
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{make_scratch_path(spark, 'library')}.zip"
        FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)


def sanitize_utf8(column: str = "text") -> Column:
    """Make a text column safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def split_ranges_by_size(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose total size exceeds `limit` by at most one row."""
    bucket_ids = (
        sizes_to_offsets(sizes.astype(np.int64).clip(min=ROW_BYTES))[:-1] // limit
    )
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches of about `slice_bytes` of `text`, never splitting a single text.

    Workers are reused across tasks, so this allocates from the system pool and releases unused memory afterwards.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, end - start)
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    compute: Callable[[pa.Array], Sequence],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to batches of `text`, returning `passthrough_cols` followed by the `added_schema` columns."""
    prepare_workers(df.sparkSession)
    source_df = df.select(*passthrough_cols, sanitize_utf8())
    schema = StructType(
        [*source_df.schema.fields[:-1], *StructType.fromDDL(added_schema).fields]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch["text"])], schema.names
            )

    return source_df.mapInArrow(process_batches, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the n + 1 offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _validity, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array holding the raw in-memory bytes of each range of `values`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    binaries = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return binaries.cast(pa.binary())


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a list array with one list per range of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the n + 1 offsets of consecutive ranges with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def gather_ranges(
    bounds: np.ndarray, range_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element positions of the selected ranges and the offsets that delimit them."""
    sizes = bounds[range_indices + 1] - bounds[range_indices]
    new_bounds = sizes_to_offsets(sizes)
    return (
        np.arange(new_bounds[-1])
        + np.repeat(bounds[range_indices] - new_bounds[:-1], sizes),
        new_bounds,
    )
