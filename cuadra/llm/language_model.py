"""Naive Bayes language model over hashed byte trigrams of a text's words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    flatten_bytes,
    prepare_workers,
    slice_text_batches,
    sanitize_utf8,
)

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Probability mass that each language reserves for trigrams not seen in its training sample.
BACKGROUND_WEIGHT = 0.05
# Each byte appears in three trigrams, so log-likelihoods are divided by this to avoid triple counting.
TRIGRAM_OVERLAP = 3

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(0x100)])
_NORMALIZED_BYTES = np.where(_IS_LETTER, np.arange(0x100), 0).astype(np.uint32)


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Per-language trigram log-likelihood ratios against a uniform background distribution.

    The last entry in `languages` is `UNDETERMINED`, the background itself, which scores highest when no known language fits.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language likelihoods, normalized to sum to 1, and its number of letter bytes."""
        buckets, offsets = compute_trigram_buckets(texts)
        log_ratio_sums = [
            np.add.reduceat(ratios.take(buckets), offsets[:-1], dtype=np.float64)
            for ratios in self.log_ratios
        ]
        log_likelihoods = np.column_stack(log_ratio_sums) / TRIGRAM_OVERLAP
        unnormalized = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        letter_counts = np.add.reduceat(buckets < BUCKETS, offsets[:-1], dtype=np.int64)
        return unnormalized / unnormalized.sum(axis=1, keepdims=True), letter_counts


def parse_language_code(tag: Column) -> Column:
    """Extract the lowercase primary language code from a tag such as `pt-BR`, or null if it names no language."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?:[-_,]|\s*$)", 1)
    return F.when(~code.isin("", UNDETERMINED, "mis", "mul", "zxx"), code)


def fit_language_model(
    documents: DataFrame, sample_size: int = 5_000, max_languages: int = 200
) -> TrigramLanguageModel:
    """Fit a model for the `max_languages` most frequent `lang` values, using about `sample_size` documents each.

    Documents are sampled by a hash of `doc_id`, and trigrams are counted on the executors. Rows with no
    language or no letters are ignored. If no rows remain, the model classifies every text as undetermined.
    """
    prepare_workers(documents.sparkSession)
    labelled = documents.select(
        "doc_id", parse_language_code(F.col("lang")).alias("lang"), sanitize_utf8()
    )
    lang_counts = labelled.dropna(subset="lang").groupBy("lang").count()
    doc_counts = dict(
        sorted(lang_counts.orderBy(F.desc("count"), "lang").take(max_languages))
    )
    lang_index = (
        F.array_position(
            F.lit(list(doc_counts)).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    doc_count = F.get(F.lit(list(doc_counts.values())).cast("array<long>"), lang_index)
    sample = labelled.filter(
        F.pmod(F.xxhash64("doc_id"), doc_count) < sample_size
    ).select(lang_index.alias("number"), "text")
    shape = (len(doc_counts), BUCKETS + 1)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(shape, np.int64).ravel()
        for batch in slice_text_batches(batches):
            buckets, offsets = compute_trigram_buckets(batch["text"])
            np.add.at(
                partition_counts,
                np.repeat(batch["number"].to_numpy() * shape[1], np.diff(offsets))
                + buckets,
                1,
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partition_counts),
                "n": partition_counts[partition_counts > 0],
            }
        )

    sparse_counts = (
        sample.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    totals = counts[:, :BUCKETS].sum(axis=1)
    frequencies = counts[totals > 0, :BUCKETS] / totals[totals > 0, None]
    log_ratios = np.pad(
        np.log((1 - BACKGROUND_WEIGHT) * frequencies * BUCKETS + BACKGROUND_WEIGHT),
        (0, 1),
    ).astype(np.float32)
    return TrigramLanguageModel(
        (*(code for code, total in zip(doc_counts, totals) if total), UNDETERMINED),
        log_ratios,
    )


def compute_trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte (`BUCKETS` for non-letters) and each text's offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    letters = _NORMALIZED_BYTES.take(data)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = np.full(len(data), BUCKETS, np.intp)
    np.copyto(
        buckets[1:-1],
        trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS),
        where=letters[1:-1] > 0,
    )
    return buckets, offsets
