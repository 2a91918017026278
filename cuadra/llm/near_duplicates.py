"""Near-duplicate detection: SuperMinHash LSH finds candidates, and full shingle sets verify them.

Candidate pairs are never materialised, since one bucket may hold a third of the corpus. Instead:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id as the representative.
2. Each document that shares a bucket is assigned to one bounded-size block based on its `home`, the smallest
   id in any of its buckets. A task verifies the candidates within a block and merges them with union-find.
   The home document is replicated to each of those blocks, which reconnects a component split across them.
3. A bucket that still spans several blocks and components may contain a missed link. Members outside its
   largest component are replicated to its other blocks and verified in the same way. In a large bucket,
   members with too many shingles exclusive to their component are pruned, such as pages that share only
   a template.

As a result, any two documents that share a bucket are compared, already in the same component, or provably
below the similarity threshold.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.numbers import zero_if_null, sum_or_zero
from cuadra.llm.batches import as_lists, map_texts, sanitize_utf8
from cuadra.llm.block_links import find_links_in_block
from cuadra.llm.lookups import join_lookup, text_hash, join_findings
from cuadra.llm.superminhash import SimilarityConfig, compute_band_keys
from cuadra.llm.words import build_shingle_sets
from cuadra.operators.graphs import connected_components
from cuadra.operators.joins import lookup_join
from cuadra.operators.lineage import measured_snapshot, snapshot

BLOCK_SHINGLES = 500_000
# Minimum document weight in shingles, which bounds the number of documents per block.
LEAST_WEIGHT = 500
# Bucket size from which counting exclusive shingles costs less than the cross-block comparisons it avoids.
CROWDED_BUCKET = 64


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with no words matches nothing. Rows
    with the same id are treated as one document: `n_rows` counts them, and `text_hash` identifies the
    text used, which is the one with the most shingles. Rows with a null id are excluded. `block_shingles`
    controls the amount of work per task and does not affect the result.
    """
    sketches = snapshot(_compute_sketches(documents, similarity))
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    first = F.min_by(
        F.struct("doc_id", "text_hash", "n_shingles", "buckets"), "doc_id"
    ).alias("first")
    unique_docs = snapshot(
        by_fingerprint.agg(first, F.count("*").alias("copies")).select(
            "fingerprint", "copies", "first.*"
        )
    )

    components = _find_linked_components(
        documents, unique_docs, similarity, block_shingles
    )
    duplicated = unique_docs.join(components, "doc_id", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    labels = duplicated.select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return join_lookup(sketches.drop("buckets"), labels, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows have that id, only one is kept. Rows with a null id are not compared and are all kept.
    """
    duplicates = snapshot(
        find_near_duplicate_groups(documents, similarity).filter(
            "NOT kept OR n_rows > 1"
        )
    )
    rows = documents.select("doc_id", text_hash(), F.struct("*").alias("row"))
    decisions = duplicates.select(
        "doc_id", "kept", F.col("text_hash").alias("chosen_text")
    )
    flagged = join_lookup(rows, decisions, "doc_id", "left", sparse=True)
    deduplicated = flagged.filter("kept IS NULL")
    if not duplicates.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("kept AND text_hash = chosen_text").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.select("row.*")


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per id with the size, 128-bit fingerprint and LSH buckets of its shingle set."""

    def sketch_batch(texts: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
        fingerprints = [
            xxhash.xxh3_128_hexdigest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        band_keys = compute_band_keys(shingles, offsets, similarity)
        return [
            np.diff(offsets),
            fingerprints,
            as_lists(band_keys.ravel(), np.arange(len(offsets)) * similarity.bands),
        ]

    sketches = map_texts(
        documents.filter(F.isnotnull("doc_id")),
        [F.col("doc_id").cast("long"), text_hash()],
        sketch_batch,
        "n_shingles long, fingerprint string, buckets array<long>",
    )
    largest = F.max(
        F.struct("n_shingles", "text_hash", "fingerprint", "buckets")
    ).alias("largest")
    return (
        sketches.groupBy("doc_id")
        .agg(largest, F.count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "largest.*")
    )


def _find_linked_components(
    documents: DataFrame,
    unique_docs: DataFrame,
    similarity: SimilarityConfig,
    max_capacity: int,
) -> DataFrame:
    """Return the connected `component` of each document in `unique_docs` that has a near duplicate."""
    members = snapshot(_find_shared_buckets(unique_docs))
    assignments, capacity = _assign_blocks(members, unique_docs, max_capacity)
    joined, match_col = join_findings(
        documents.select("doc_id", "text"), assignments.select("doc_id", "text_hash")
    )
    candidates = joined.filter(F.isnotnull(match_col)).select(
        f"{match_col}.doc_id", sanitize_utf8()
    )
    texts = snapshot(candidates.dropDuplicates(["doc_id"]))

    def find_links(block_rows: DataFrame) -> DataFrame:
        blocks = lookup_join(block_rows, texts, "doc_id", "inner").groupBy(
            "block", "part"
        )
        return blocks.applyInArrow(
            lambda block: find_links_in_block(block, similarity),
            "doc_id long, component long",
        )

    block_members = (
        assignments.select("doc_id", "block")
        .union(assignments.select("home", "block"))
        .distinct()
    )
    first_pass_rows = block_members.selectExpr(
        "doc_id", "block", "0 AS part", "doc_id AS component", "true AS is_new"
    )
    components = connected_components(find_links(first_pass_rows)).toDF(
        "doc_id", "component"
    )

    labelled = assignments.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    unresolved = snapshot(_find_unresolved_members(members, labelled))
    if unresolved.isEmpty():
        return components
    remaining = snapshot(
        _prune_candidates(
            _with_exclusive_shingle_counts(unresolved, texts, similarity), similarity
        )
    )
    cross_block_links = find_links(_visiting_seats(remaining, similarity, capacity))
    return connected_components(components.union(cross_block_links)).toDF(
        "doc_id", "component"
    )


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, with the bucket's smallest id as `leader`."""
    doc_buckets = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return join_lookup(
        doc_buckets, bucket_stats.filter("size > 1").drop("size"), "bucket", sparse=True
    )


def _assign_blocks(
    members: DataFrame, unique_docs: DataFrame, max_capacity: int
) -> tuple[DataFrame, int]:
    """Assign each candidate to a `block`, and return the assignments and the block capacity.

    The capacity is at most `max_capacity`, and is reduced to spread work across all tasks. Large `home`
    groups are split across several blocks, while small ones share a block.
    """
    candidates = members.groupBy("doc_id").agg(F.min("leader").alias("home"))
    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight")
    weighted = candidates.join(
        unique_docs.select("doc_id", "text_hash", "n_shingles", weight), "doc_id"
    )
    candidates, total_weight = measured_snapshot(weighted, sum_or_zero("weight"))
    n_blocks = max(
        math.ceil(total_weight / max_capacity),
        int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    capacity = max(math.ceil(total_weight / n_blocks), math.ceil(max_capacity / 10))
    block = F.pmod(F.xxhash64("home") % n_blocks + F.col("part"), F.lit(n_blocks))
    return (
        snapshot(
            _split_by_capacity(candidates, "home", capacity)
            .withColumn("block", block)
            .drop("part")
        ),
        capacity,
    )


def _split_by_capacity(rows: DataFrame, key: str, capacity: int) -> DataFrame:
    """Add a `part` salt column that splits each key's rows into groups with a total `weight` of about `capacity`."""
    skewed_keys = (
        rows.groupBy(key)
        .agg(F.ceil(F.sum("weight") / capacity).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    return (
        join_lookup(rows, skewed_keys, key, "left")
        .withColumn("part", salt)
        .drop("parts")
    )


def _find_unresolved_members(members: DataFrame, places: DataFrame) -> DataFrame:
    """Return the members of buckets that span several blocks and components, flagging the largest component."""
    assignments = places.select("doc_id", "block", "component", "n_shingles", "weight")
    assigned_members = members.select("bucket", "doc_id").join(assignments, "doc_id")
    component_stats = assigned_members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"),
        (F.sum("size") >= CROWDED_BUCKET).alias("is_crowded"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_split"),
    )
    unresolved = join_lookup(
        assigned_members,
        bucket_stats.filter("is_split").drop("is_split"),
        "bucket",
        sparse=True,
    )
    return unresolved.withColumn(
        "in_largest", F.col("component") == F.col("largest")
    ).drop("largest")


def _with_exclusive_shingle_counts(
    undecided: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `n_private`, the number of a member's shingles known to occur in no other component of its bucket."""
    large_bucket_docs = undecided.filter("is_crowded").select("doc_id", "component")
    if large_bucket_docs.isEmpty():
        return undecided.withColumn("n_private", F.lit(0))

    def shingle_batch(batch: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(batch, similarity.shingle_words)
        return [as_lists(shingles.view(np.int64), offsets)]

    shingle_sets = map_texts(
        large_bucket_docs.distinct().join(texts, "doc_id"),
        large_bucket_docs.columns,
        shingle_batch,
        "shingles array<long>",
    )
    doc_shingles = snapshot(shingle_sets).select(
        *large_bucket_docs.columns, F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_counts = (
        join_lookup(
            doc_shingles, shingle_flags.filter("is_shared").select("shingle"), "shingle"
        )
        .groupBy("doc_id")
        .count()
    )
    n_exclusive = F.when(
        F.col("is_crowded"), F.col("n_shingles") - zero_if_null("count")
    ).otherwise(0)
    return snapshot(
        undecided.join(shared_counts, "doc_id", "left")
        .withColumn("n_private", n_exclusive)
        .drop("count")
    )


def _similarity_bound_aggregates() -> list[Column]:
    """Return the aggregates that `_may_reach_threshold` needs for a group of members."""
    return [
        F.min("n_shingles").alias("fewest"),
        F.max("n_shingles").alias("most"),
        F.min("n_private").alias("foreign"),
    ]


def _may_reach_threshold(similarity: SimilarityConfig) -> Column:
    """Check whether a document could reach the threshold with any member summarised by `_similarity_bound_aggregates`."""
    max_intersection = F.least(
        F.col("n_shingles") - F.col("n_private"), F.col("most") - F.col("foreign")
    )
    min_union = F.col("n_shingles") + F.greatest(
        "foreign", F.col("fewest") - max_intersection
    )
    numerator, denominator = similarity.ratio
    return denominator * max_intersection >= numerator * min_union


def _prune_candidates(undecided: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep only the members that could reach the similarity threshold within their bucket."""
    bucket_bounds = undecided.groupBy("bucket").agg(*_similarity_bound_aggregates())
    return (
        join_lookup(undecided, bucket_bounds, "bucket")
        .filter(_may_reach_threshold(similarity))
        .select(undecided.columns)
    )


def _visiting_seats(
    undecided: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    """Build the block assignments for the cross-block comparison pass.

    Documents replicated to a block are split into bounded-size parts, and the block's own unresolved
    members are copied to every part.
    """
    target_blocks = undecided.groupBy("bucket", F.col("block").alias("target")).agg(
        F.bool_or("in_largest").alias("has_largest"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        ),
        *_similarity_bound_aggregates(),
    )
    doc_targets = (
        lookup_join(
            undecided.filter("NOT in_largest"), target_blocks, "bucket", "inner"
        )
        # When two documents would be replicated to each other's block, one direction is enough.
        .filter("target < block OR target > block AND has_largest")
        .filter("NOT (component <=> only_component)")
        .filter(_may_reach_threshold(similarity))
    )
    replicas = snapshot(
        doc_targets.select(
            "doc_id", "component", "weight", F.col("target").alias("block")
        ).distinct()
    )
    salted_replicas = _split_by_capacity(replicas, "block", capacity).drop("weight")
    block_members = undecided.select("doc_id", "component", "block").distinct()
    salted_members = lookup_join(
        block_members,
        salted_replicas.select("block", "part").distinct(),
        "block",
        "inner",
    )
    return salted_replicas.withColumn("is_new", F.lit(True)).unionByName(
        salted_members.withColumn("is_new", F.lit(False))
    )
