"""Join narrow lookup tables to large tables, choosing the join strategy from the lookup's measured size.

Small lookups are broadcast. Larger ones use a shuffle join, prefiltered with a Bloom filter on the lookup's
keys at the cost of scanning the large table twice. If no filter of bounded size would help, all rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.numbers import sum_or_zero
from cuadra.llm.sieve import split_by_candidate_keys
from cuadra.operators.joins import union_by_name
from cuadra.operators.lineage import measured_snapshot
from cuadra.operators.skew import skew_aware_join
from cuadra.sources.folders import generate_unique_name

BROADCAST_BYTES = 32 << 20


def text_hash() -> Column:
    """Hash `text`. Combined with `doc_id`, this distinguishes rows even when IDs are null or duplicated."""
    return F.xxhash64("text").alias("text_hash")


def snapshot_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return a snapshot and whether it fits in `BROADCAST_BYTES`, measured as uncompressed JSON including field names."""
    rows, size_bytes = measured_snapshot(
        rows, sum_or_zero(F.octet_length(F.to_json(F.struct(*rows.columns))))
    )
    return rows, size_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sparse: bool = False,
) -> DataFrame:
    """Inner or left join `rows` to a lookup with one row per join key, handling key skew in `rows`.

    Set `sparse` when most rows are expected to have no match, to enable Bloom filtering. It does not affect the result.
    """
    lookup, can_broadcast = snapshot_and_check_broadcast(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), key, how)
    if not sparse:
        return skew_aware_join(rows, lookup, key, how)
    candidates, unmatched = split_by_candidate_keys(rows, lookup, key)
    joined = skew_aware_join(candidates, lookup, key, how)
    return union_by_name([joined, unmatched]) if how == "left" else joined


def join_findings(
    documents: DataFrame, findings: DataFrame, hash_cols: Sequence[str] = ("text",)
) -> tuple[DataFrame, str]:
    """Left join `findings` to the documents as a struct column, and return the result and that column's name.

    `findings` must have at most one row per `doc_id` and `text_hash` (the hash of `hash_cols`). The struct
    is null for unmatched rows, and its name is unique to avoid collisions with existing columns.
    """
    findings_col = generate_unique_name("findings").replace("-", "_")
    findings, can_broadcast = snapshot_and_check_broadcast(findings)
    nested_findings = findings.select(F.struct("*").alias(findings_col))
    join_condition = F.col("doc_id").eqNullSafe(
        nested_findings[findings_col].doc_id
    ) & (F.xxhash64(*hash_cols) == nested_findings[findings_col].text_hash)
    if can_broadcast:
        return (
            documents.join(F.broadcast(nested_findings), join_condition, "left"),
            findings_col,
        )
    candidates, unmatched = split_by_candidate_keys(documents, findings, "doc_id")
    return (
        union_by_name(
            [candidates.join(nested_findings, join_condition, "left"), unmatched]
        ),
        findings_col,
    )


def exclude_documents(
    documents: DataFrame, exclusions: DataFrame, hash_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Anti-join the documents against `exclusions` on `doc_id` and `text_hash`."""
    joined, match_col = join_findings(
        documents, exclusions.select("doc_id", "text_hash").distinct(), hash_cols
    )
    return joined.filter(F.isnull(match_col)).drop(match_col)
