"""Read and write a tokenised corpus as flat binary files that a training job can memory-map.

Each shard consists of three headerless files of little-endian integers:

- `<name>.tokens`: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- `<name>.offsets`: n + 1 uint64 token offsets into that file, which delimit its n documents;
- `<name>.docs`: the n int64 document ids.

`manifest.parquet` lists the shards in order. A shard's `base` is the total token count of the preceding
shards, so `base` plus an offset is a global position in the corpus. Each task attempt writes under a unique
name and the manifest is committed last, so orphaned files from a lost executor are never read.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    as_binaries,
    as_lists,
    split_ranges_by_size,
    prepare_workers,
    slice_text_batches,
    sanitize_utf8,
)
from cuadra.llm.byte_bpe import ENCODING_BYTES, Vocabulary, codec_of
from cuadra.sources.folders import FileSystem

_SHARD_SCHEMA = "shard long, name string, id_bytes long, n_documents long, n_unnamed long, n_tokens long"
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenise each row, append `end_id`, and write the result to a new corpus in ascending `doc_id` order.

    Null or empty text is encoded as just `end_id`. Rows with a null id come first, and rows with the same
    id are ordered deterministically by a hash of their text. One shard is written per range partition.
    `folder` can be on any filesystem that both Spark and Arrow can write to.
    """
    spark = documents.sparkSession
    fs = FileSystem(spark, folder)
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} can't be a token id")
    if fs.exists(_manifest_path(folder)):
        raise FileExistsError(_manifest_path(folder))
    fs.make_folder(folder)
    folder_uri = fs.absolute(folder)
    prepare_workers(spark)

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_utf8())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(
        lambda batches: _write_shard(batches, folder_uri, vocabulary, end_id),
        _SHARD_SCHEMA,
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards.withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    ).write.parquet(_manifest_path(folder))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset (`start`), `n_tokens` and token `ids`.

    If `packed` is true, `ids` is a binary column of little-endian 32-bit integers instead of an array.
    """
    prepare_workers(spark)
    folder_uri = FileSystem(spark, folder).absolute(folder)
    manifest = spark.read.parquet(_manifest_path(folder))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(folder_uri, shard, packed)

    partitioned_by_shard = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    ids_type = "binary" if packed else "array<int>"
    return partitioned_by_shard.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest.parquet"


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI. Local files are memory-mapped; remote files use range reads."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), os.path.normpath(
            uri.removeprefix("file:")
        )
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    vocabulary: Vocabulary,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    sliced_batches = slice_text_batches(batches, ENCODING_BYTES)
    if (first_batch := next(sliced_batches, None)) is None:
        return
    codec = codec_of(vocabulary)
    token_dtype = np.dtype("<u2" if max(codec.size - 1, end_id) < 1 << 16 else "<u4")
    shard_id = TaskContext.get().partitionId()
    shard_name = f"{shard_id:010d}-{uuid.uuid4().hex}"
    fs, path = _resolve_filesystem(f"{folder_uri}/{shard_name}")
    n_documents = n_null_ids = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}.tokens") as token_file,
        fs.open_output_stream(f"{path}.offsets") as offset_file,
        fs.open_output_stream(f"{path}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET))
        for batch in chain([first_batch], sliced_batches):
            token_ids, batch_offsets = codec.encode(batch["text"])
            token_file.write(
                np.insert(token_ids.astype(token_dtype), batch_offsets[1:], end_id)
            )
            offset_file.write(
                (n_tokens + batch_offsets + np.arange(len(batch_offsets)))[1:].astype(
                    _OFFSET
                )
            )
            doc_file.write(batch["doc_id"].fill_null(0).to_numpy().astype(_DOC_ID))
            n_documents += len(batch)
            n_null_ids += batch["doc_id"].null_count
            n_tokens += len(token_ids) + len(batch)
    counts = {"n_documents": n_documents, "n_unnamed": n_null_ids, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": shard_name,
                "id_bytes": token_dtype.itemsize,
                **counts,
            }
        ]
    )


def _read_shard(folder_uri: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(f"{folder_uri}/{shard['name']}")
    token_dtype = np.dtype(f"<u{shard['id_bytes']}")
    with (
        fs.open_input_file(f"{path}.tokens") as token_file,
        fs.open_input_file(f"{path}.offsets") as offset_file,
        fs.open_input_file(f"{path}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET).astype(np.int64)
        doc_ids = np.frombuffer(doc_file.read_buffer(), _DOC_ID)
        actual_sizes = (len(doc_ids), len(offsets) - 1, token_file.size())
        if actual_sizes != (
            shard["n_documents"],
            shard["n_documents"],
            shard["n_tokens"] * token_dtype.itemsize,
        ):
            raise OSError(
                f"the files of {path} don't have the sizes that the manifest gives"
            )
        for start, end in split_ranges_by_size(np.diff(offsets)):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            token_ids = np.frombuffer(
                token_file.read_buffer(int(batch_offsets[-1]) * token_dtype.itemsize),
                token_dtype,
            ).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:end],
                        mask=np.arange(start, end) < shard["n_unnamed"],
                    ),
                    "start": shard["base"] + offsets[start:end],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": (as_binaries if packed else as_lists)(
                        token_ids, batch_offsets
                    ),
                }
            )
