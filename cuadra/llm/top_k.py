"""Exact top-k inner product search, using a ball tree per shard and rounds that share the kth best score.

Vectors are hash-partitioned by id into shards, and queries into blocks, so both have bounded size regardless
of how the vectors cluster. Each task searches one shard for one block. Each round covers several times as many
shards as all previous rounds combined, and uses their kth best scores as thresholds. This prunes entire subtrees
and keeps the number of matches emitted per query in each round constant, instead of k per shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cuadra.llm.ball_tree import NO_ID, TopKSearch
from cuadra.llm.batches import prepare_workers
from cuadra.operators.lineage import snapshot

# Target number of vector components per shard and queries per block.
VALUES_PER_SHARD = 4_000_000
QUERIES_PER_BLOCK = 8_192
ROUND_GROWTH_FACTOR = 8


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    shard_values: int = VALUES_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top k vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an array column `embedding`. If both hold integers, scores are exact longs
    that saturate on overflow; otherwise they are doubles. Ties go to the smaller id. With `skip_own`, a query
    does not match the vector with the same id. Rows are ignored if their id or vector is null, or a component
    is null or not finite. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the greatest
    vector. `shard_values` and `block_queries` only control partitioning and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (vectors, queries)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors_df = snapshot(_clean_vectors(vectors, numeric_type))
    queries_df = snapshot(
        _clean_vectors(queries, numeric_type).toDF("query_id", "embedding")
    )

    num_vectors, dim = vectors_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    num_blocks = max(math.ceil(queries_df.count() / block_queries), 1)
    min_shards = math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(math.ceil(num_vectors * (dim or 1) / shard_values), min_shards)
    vectors_df = vectors_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    queries_df = queries_df.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, skip_own)

    match_schema = f"query_id long, vec_id long, score {numeric_type}"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k_df = spark.range(0).selectExpr(
        "id AS query_id",
        "id AS vec_id",
        f"CAST(id AS {numeric_type}) AS score",
        "0 AS rank",
    )
    for first_shard, last_shard in _iter_shard_ranges(num_shards):
        thresholds_df = top_k_df.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        round_queries_df = queries_df.join(
            thresholds_df, "query_id", "left"
        ).withColumn("shard", _explode_range(first_shard, last_shard))
        round_vectors_df = vectors_df.filter(
            F.col("shard").between(first_shard, last_shard)
        ).withColumn("block", _explode_range(0, num_blocks - 1))
        cogrouped = round_vectors_df.groupBy("shard", "block").cogroup(
            round_queries_df.groupBy("shard", "block")
        )
        candidates_df = top_k_df.drop("rank").union(
            cogrouped.applyInArrow(search, match_schema)
        )
        top_k_df = snapshot(
            candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
                F.col("rank") <= k
            )
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return (
        typed_df.filter(F.isnotnull("vec_id") & is_finite)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _iter_shard_ranges(num_shards: int) -> Iterator[tuple[int, int]]:
    start, end = 0, 1
    while start < num_shards:
        yield start, min(end, num_shards) - 1
        start, end = end, end * ROUND_GROWTH_FACTOR


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))


def _search_shard(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    lengths_per_table = [
        pc.list_value_length(table["embedding"]).to_numpy() for table in (shard, block)
    ]
    dim = max(lengths.max(initial=1) for lengths in lengths_per_table)
    vectors, queries = (
        _to_matrix(table["embedding"], lengths, dim)
        for table, lengths in zip((shard, block), lengths_per_table)
    )
    thresholds = (
        block["floor"]
        .fill_null(-math.inf if vectors.dtype.kind == "f" else -NO_ID)
        .to_numpy()
    )

    search = TopKSearch(queries, query_ids if skip_own else None, thresholds, k)
    if len(vectors) and len(queries):
        search.run(vectors, shard["vec_id"].to_numpy())
    is_match = search.ids != NO_ID
    matched_query_ids = query_ids[np.nonzero(is_match)[0]]
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": search.ids[is_match],
            "score": search.scores[is_match],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, lengths: np.ndarray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix
