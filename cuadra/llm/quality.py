"""Document quality scoring with a factorisation machine over hashed words, text statistics and metadata.

The model captures pairwise feature interactions through low-rank factors, so it can learn, for example,
that repetition matters in long texts but not in short ones. It is trained on a bounded sample, and then
scores every document in a single scan without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from cuadra.llm.batches import (
    as_lists,
    sizes_to_offsets,
    flatten_bytes,
    prepare_workers,
    slice_text_batches,
    sanitize_utf8,
)
from cuadra.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from cuadra.llm.words import hash_words, build_shingle_sets_from_words

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
# Each statistic is linearly interpolated between its two nearest knots, so its effect can be non-linear.
NUM_KNOTS = 12

# Byte classes whose frequencies in a text are used as statistics. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "|",
    "#$%&*@^~+=_<>{}[]\\",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _NUM_STATISTICS * NUM_KNOTS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the `metadata` columns it uses in addition to the text."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_size: int = 20_000,
    rank: int = 8,
    steps: int = 600,
) -> QualityModel:
    """Fit a model for `quality` (0 or 1, keyed by `doc_id` in `labels`) on at most `sample_size` labelled documents.

    The sample is selected by a hash of the id, and only its features are collected to the driver. Null and
    non-binary labels are ignored, multiple labels for a document are averaged, and rows are deduplicated
    by id. If there are no labelled documents, the model scores everything 0.5.
    """
    prepare_workers(documents.sparkSession)
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = _extract_features(batch)
            columns = {
                "features": as_lists(rows.features, rows.bounds),
                "values": as_lists(rows.values, rows.bounds),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "label": batch["label"],
                    **columns,
                }
            )

    labelled = _prepare_inputs(documents, metadata).join(F.broadcast(sample), "doc_id")
    featurized = labelled.mapInArrow(
        featurize_batches,
        "doc_id long, label double, features array<int>, values array<float>",
    )
    deduplicated = featurized.groupBy("doc_id").agg(
        F.max(F.struct("label", "features", "values")).alias("row")
    )
    table = deduplicated.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        features,
        values,
        sizes_to_offsets(pc.list_value_length(table["values"]).to_numpy()),
    )
    return QualityModel(
        fit_factorization_machine(
            rows, table["label"].to_numpy(), _NUM_FEATURES, rank, steps
        ),
        tuple(metadata),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of good quality, for each input row.

    Null text is scored as an empty string, and null metadata is treated as a separate category.
    """
    prepare_workers(documents.sparkSession)
    inputs = _prepare_inputs(documents, model.metadata)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.machine.probabilities(_extract_features(batch)),
                }
            )

    return inputs.mapInArrow(
        score_batches, StructType([inputs.schema[0]]).add("score", "double")
    )


def _prepare_inputs(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_to_bucket(col_name: str) -> Column:
        value = F.col(col_name)
        if isinstance(documents.schema[col_name].dataType, NumericType):
            # Bin numeric values by order of magnitude.
            value = F.rint(F.asinh(value))
        return F.pmod(F.hash(F.lit(col_name), value), F.lit(METADATA_BUCKETS))

    buckets = F.array(*map(hash_to_bucket, metadata)).cast("array<int>")
    return documents.select(
        F.col("doc_id").alias("doc_id"), buckets.alias("metadata"), sanitize_utf8()
    )


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build each text's sparse features: square-rooted hashed term frequencies, then metadata and text statistics."""
    n_rows = len(batch)
    word_hashes, row_indices = hash_words(batch["text"])
    flat_indices, counts = np.unique(
        row_indices * WORD_BUCKETS + (word_hashes % WORD_BUCKETS).astype(np.int64),
        return_counts=True,
    )
    word_rows, word_buckets = np.divmod(flat_indices, WORD_BUCKETS)
    term_freqs = counts / np.bincount(row_indices, minlength=n_rows)[word_rows]

    metadata = WORD_BUCKETS + batch["metadata"].flatten().to_numpy().reshape(n_rows, -1)
    scaled_stats = _compute_text_statistics(
        batch["text"], word_hashes, row_indices
    ).clip(0, 1) * (NUM_KNOTS - 1)
    lower_knot = np.minimum(scaled_stats.astype(int), NUM_KNOTS - 2)
    knot_features = (
        WORD_BUCKETS
        + METADATA_BUCKETS
        + np.arange(_NUM_STATISTICS) * NUM_KNOTS
        + lower_knot
    )
    dense_features = np.hstack([metadata, knot_features, knot_features + 1])
    dense_values = np.hstack(
        [
            np.ones(metadata.shape),
            1 - (scaled_stats - lower_knot),
            scaled_stats - lower_knot,
        ]
    )

    feature_rows = np.concatenate(
        [word_rows, np.repeat(np.arange(n_rows), dense_features.shape[1])]
    )
    order = np.argsort(feature_rows, kind="stable")
    return SparseRows(
        np.concatenate([word_buckets, dense_features.ravel()]).astype(np.int32)[order],
        np.concatenate([np.sqrt(term_freqs), dense_values.ravel()]).astype(np.float32)[
            order
        ],
        sizes_to_offsets(np.bincount(feature_rows)),
    )


def _compute_text_statistics(
    texts: pa.Array, word_hashes: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Compute byte class frequencies, length statistics and n-gram repetition per text, scaled to roughly [0, 1]."""
    n_rows = len(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    data, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    n_words = np.bincount(row_indices, minlength=n_rows)
    class_counts = np.bincount(
        np.repeat(np.arange(n_rows) * n_classes, n_bytes)
        + _BYTE_CLASS_LOOKUP.take(data),
        minlength=n_rows * n_classes,
    )

    def repetition_ratio(ngram_size: int) -> np.ndarray:
        n_distinct = np.diff(
            build_shingle_sets_from_words(word_hashes, row_indices, n_rows, ngram_size)[
                1
            ]
        )
        return 1 - np.maximum(n_distinct, 1) / np.maximum(n_words - ngram_size + 1, 1)

    return np.column_stack(
        [
            np.sqrt(
                class_counts.reshape(n_rows, n_classes)
                / np.maximum(n_bytes, 1)[:, None]
            ),
            np.log1p(n_words) / 10,
            n_bytes / np.maximum(n_words, 1) / 16,
            *map(repetition_ratio, (1, 2, 5)),
        ]
    )
