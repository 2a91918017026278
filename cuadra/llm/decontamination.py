"""Detect and remove benchmark passages in training text, using only DataFrame functions.

The benchmark's word windows (n-grams) are broadcast as a hash table. Each task slides a window over its
documents, probes the table with 64-bit hashes and verifies every hit word for word. Only hits are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.lookups import text_hash, join_findings, exclude_documents
from cuadra.llm.words import SEPARATORS, evaluate_once, split_words, text_or_empty
from cuadra.operators.joins import union_by_name
from cuadra.operators.lineage import snapshot

TABLE_BYTES = 128 << 20
# Hash table overhead per window, excluding its words.
ENTRY_BYTES = 96


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Return `n_words`, `n_hit`, `spans` and `items` for each text, keyed by `doc_id` and `text_hash`.

    `benchmark` has `item_id` and `text`. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lowercased. A word is a hit if it is part of a match with `window` consecutive words of an item, or
    with the whole of a shorter item. `spans` holds the runs of hit words (zero-based `first` and `last`)
    and `items` the sorted ids of the matched items. Items without words match nothing, and items with a
    null id match but aren't listed. Duplicate rows in either table count once, and a null `doc_id` is
    treated as a regular id.

    If the benchmark windows exceed `table_bytes`, they are hash-partitioned and each partition takes one scan.
    """
    windows = snapshot(_build_benchmark_windows(benchmark, window))
    lengths, total_bytes = windows.agg(
        F.collect_set("length"), F.sum(F.octet_length("phrase") + ENTRY_BYTES)
    ).first()
    probes = _build_probe_hashes(documents, sorted(lengths) or [window])
    n_partitions = math.ceil((total_bytes or 1) / table_bytes)
    hits = union_by_name(
        snapshot(
            _match_windows(
                probes, windows.filter(F.pmod("key", F.lit(n_partitions)) == i)
            )
        )
        for i in range(n_partitions)
    )

    hit_positions = F.collect_set(
        F.when(
            F.isnotnull("length"),
            F.sequence("start", F.col("start") + F.col("length") - 1),
        )
    )
    hits_per_text = hits.groupBy("doc_id", "text_hash", "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return hits_per_text.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit,
        _find_consecutive_runs(F.col("hit")).alias("spans"),
        "items",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which `find_contamination` reports a hit, preserving all columns."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark, window).filter("n_hit > 0")
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove each hit word and its trailing separators from `text`, keeping every row and the rest of the text."""
    contaminated_df = find_contamination(documents, benchmark, window).filter(
        "n_hit > 0"
    )
    gap_starts = F.concat(
        F.array(F.lit(0)), F.transform("spans", lambda span: span["last"] + 1)
    )
    gap_ends = F.concat(F.col("spans.first"), F.array(F.col("n_words").cast("int")))
    gaps = F.arrays_zip(gap_starts.alias("first"), gap_ends.alias("end")).alias("gaps")
    joined_df, findings_col = join_findings(
        documents, contaminated_df.select("doc_id", "text_hash", gaps)
    )

    def concat_clean_words(words: Column) -> Column:
        clean_spans = F.transform(
            f"{findings_col}.gaps",
            lambda gap: F.slice(words, gap["first"] + 1, gap["end"] - gap["first"]),
        )
        return F.array_join(F.flatten(clean_spans), "")

    leading_separators = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    words_with_separators = F.regexp_extract_all(
        "text", F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0
    )
    clean_text = F.concat(
        leading_separators, evaluate_once(words_with_separators, concat_clean_words)
    )
    return joined_df.withColumn(
        "text", F.when(F.isnull(findings_col), F.col("text")).otherwise(clean_text)
    ).drop(findings_col)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        "item_id", split_words(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.withColumn(
        "words",
        F.explode(F.transform(starts, lambda start: F.slice("words", start, window))),
    )
    key = F.aggregate(
        "words", F.lit(0).cast("long"), lambda acc, word: F.xxhash64(acc, word)
    )
    phrase = F.array_join("words", " ").alias("phrase")
    return windows.select(
        key.alias("key"), phrase, F.size("words").alias("length"), "item_id"
    ).distinct()


def _build_probe_hashes(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Compute a hash per text, start position and window length. Longer windows chain from shorter ones' hashes."""
    texts = documents.select(
        "doc_id", text_hash(), split_words(text_or_empty()).alias("words")
    )
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))))
    probes = texts.select(
        "*", starts.alias("start"), F.lit(0).cast("long").alias("hash_0")
    )
    for n in range(lengths[-1]):
        probes = probes.withColumn(
            f"hash_{n + 1}", F.xxhash64(f"hash_{n}", F.get("words", F.col("start") + n))
        )
    hashes = F.explode(F.array(*(f"hash_{length}" for length in lengths)))
    return probes.select("doc_id", "text_hash", "words", "start", hashes.alias("probe"))


def _match_windows(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return verified window matches, plus a row for each text's first word so that clean texts are reported."""
    probe_phrase = F.array_join(
        F.slice("words", F.col("start") + 1, F.col("length")), " "
    )
    join_condition = (F.col("probe") == F.col("key")) & (
        probe_phrase == F.col("phrase")
    )
    joined_df = probes.join(F.broadcast(windows), join_condition, "left")
    n_words = F.size("words").cast("long").alias("n_words")
    matches_df = joined_df.filter("key IS NOT NULL OR start = 0")
    return matches_df.select(
        "doc_id", "text_hash", n_words, "start", "length", "item_id"
    )


def _find_consecutive_runs(numbers: Column) -> Column:
    """Return the `first` and `last` value of each run of consecutive numbers in a sorted array."""
    run_starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.arrays_zip(run_starts.alias("first"), run_ends.alias("last"))
