"""Line-level deduplication across documents, using only built-in DataFrame functions.

Only line hashes are shuffled, and the result is a small bitmap per document. A keep bitmap maps n to
the 64-bit mask for lines 64n to 64n + 63, where a set bit means the line is kept. The bitmap is sparse:
masks that keep all of their lines are omitted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.lookups import text_hash, join_findings
from cuadra.llm.words import WHITESPACE, ascii_lower, evaluate_once, text_or_empty
from cuadra.operators.lineage import snapshot

# Sample one in this many lines to detect frequent ones. This affects partitioning only, never the result.
SAMPLE_INTERVAL = 64
MAX_FREQUENT_LINES = 200_000


def build_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `keep_bitmap` and `n_dropped` for each text with lines to drop, keyed by `doc_id` and `text_hash`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line with at least `min_length` characters after trimming is kept only in the document with the
    smallest ID that contains it, including any repeats there. Rows that share an ID count as one document
    and are not deduplicated against each other. Rows with a null ID are excluded from deduplication.
    """
    lines = snapshot(_hash_lines(documents, min_length))
    # Salt frequent lines with `doc_id` so that range partitioning can split these hot keys.
    salted = lines.join(
        F.broadcast(_find_frequent_lines(lines)), "line_hash", "left"
    ).withColumn("run", F.when(F.isnotnull("known_owner"), F.col("doc_id")))
    sorted_lines = salted.repartitionByRange("line_hash", "run").sortWithinPartitions(
        "line_hash", "run", "doc_id", "line"
    )
    running_window = (
        Window.partitionBy("line_hash", "run")
        .orderBy("doc_id", "line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_owner = sorted_lines.withColumn(
        "owner", F.coalesce("known_owner", F.first("doc_id").over(running_window))
    )

    duplicates = with_owner.filter("doc_id != owner").repartition("doc_id", "text_hash")
    drop_masks = duplicates.groupBy(
        "doc_id", "text_hash", F.shiftright("line", 6).alias("word")
    ).agg(F.bit_or(_line_bitmask(F.col("line"))).alias("dropped"))
    entries = F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped"))))
    return drop_masks.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(entries).alias("keep_bitmap"),
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each row's `text`, and add `n_lines` (the original count) and `n_dropped`.

    Null or empty text counts as one line and is unchanged. Existing `n_lines` and `n_dropped` columns are overwritten.
    """
    joined, findings_col = join_findings(documents, bitmaps)
    findings = F.col(findings_col)
    lines = F.split(text_or_empty(), "\n")
    mask_indices = F.sequence(F.lit(0), F.array_max(F.map_keys(findings.keep_bitmap)))
    masks = F.transform(
        mask_indices, lambda i: F.try_element_at(findings.keep_bitmap, i)
    )

    def filter_lines(masks: Column) -> Column:
        def is_kept(_line: Column, line_index: Column) -> Column:
            return (
                F.coalesce(
                    F.get(masks, F.shiftright(line_index, 6)), F.lit(-1)
                ).bitwiseAND(_line_bitmask(line_index))
                != 0
            )

        return F.array_join(F.filter(lines, is_kept), "\n")

    return joined.withColumns(
        {
            "text": F.when(findings.isNull(), F.col("text")).otherwise(
                evaluate_once(masks, filter_lines)
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(findings.n_dropped, F.lit(0)),
        }
    ).drop(findings_col)


def drop_repeated_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across documents by applying the bitmaps from `build_keep_bitmaps`."""
    return apply_bitmaps(documents, build_keep_bitmaps(documents, min_length))


def _line_bitmask(line_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), line_index % 64)


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the index and 128-bit hash of every line that is long enough to deduplicate."""
    stripped = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    hashes = F.transform(
        stripped,
        lambda line: F.when(
            F.length(line) >= min_length, F.unhex(F.md5(ascii_lower(line)))
        ),
    )
    hashed = documents.filter(F.isnotnull("doc_id")).select(
        "doc_id", text_hash(), hashes.alias("hashes")
    )
    exploded = hashed.select(
        "doc_id", "text_hash", F.posexplode_outer("hashes").alias("line", "line_hash")
    )
    return exploded.filter(F.isnotnull("line_hash"))


def _find_frequent_lines(lines: DataFrame) -> DataFrame:
    """Return the exact `known_owner` (smallest `doc_id`) of the most frequent lines.

    Each line must make up a minimum fraction of the sample, which caps the result at `MAX_FREQUENT_LINES` rows.
    """
    sample = lines.filter(
        F.pmod(F.xxhash64("doc_id", "line"), F.lit(SAMPLE_INTERVAL)) == 0
    )
    frequent = (
        sample.groupBy("line_hash")
        .count()
        .filter(F.col("count") > max(3, sample.count() / MAX_FREQUENT_LINES))
    )
    occurrences = lines.join(F.broadcast(snapshot(frequent)), "line_hash", "left_semi")
    return snapshot(
        occurrences.groupBy("line_hash").agg(F.min("doc_id").alias("known_owner"))
    )
