"""Exact top-k maximum inner product search, using dual-tree search over query and data tiles."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from rimeway.llm.search.cells import CellIndex
from rimeway.llm.search.tiles import MAX_EXACT_DOUBLE_INT, search_tile
from rimeway.operators.skew import first_per_key, lane, salted_lookup_join, top_per_key
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize

MAX_CELLS = 1_024
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column | str, scale: float) -> Column:
    """Map each component to `floor(scale * x)` as a double. Non-finite values stay non-finite."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < MAX_EXACT_DOUBLE_INT, floor(scaled)).otherwise(
            scaled
        )

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    tile_rows: int = 16_384,
    tree_rows: int = 2_048,
) -> DataFrame:
    """Return each query's top `k` rows of `data` as `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs have a bigint `vec_id` and an integer-valued `vector`. A query never matches its own
    id, and ties are broken by the smaller `vec_id`. If there are fewer than `k` candidates, all are
    returned.

    The data is partitioned into at most `MAX_CELLS` cells. Each query probes its highest-scoring cell
    first, then only the cells whose upper bound is at least its kth score. Within a cell, both sides
    are hash-partitioned by id into blocks of about `tile_rows`, and each task searches one pair of
    blocks using cover trees of `tree_rows` rows. Query vectors are deduplicated, and duplicate data
    vectors are limited to the ids small enough to win a tie, so extra duplicates add no comparisons.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    resolve to the lexicographically smallest vector. Shorter vectors are zero-padded, and scores are
    clamped to the bigint range. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Use k + 1 throughout, since a query may match itself.
    queries, data = run_concurrently(
        data.sparkSession,
        lambda: materialize(_clean_vectors(queries)),
        lambda: materialize(
            top_per_key(_clean_vectors(data), ["vector"], ["vec_id"], k + 1)
        ),
    )
    distinct_queries = queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    hits_by_vector = (
        _search_top_k(distinct_queries, data.drop("place"), k + 1, tile_rows, tree_rows)
        .groupBy("query_id")
        .agg(sort_array(collect_list(struct("rank", "vec_id", "score"))).alias("hits"))
        .join(distinct_queries.toDF("vector", "query_id"), "query_id")
        .select("vector", "hits")
    )
    non_self_hits = F.slice(
        F.filter("hits", lambda hit: hit["vec_id"] != col("vec_id")), 1, k
    )
    return (
        salted_lookup_join(queries, hits_by_vector, "vector", "vec_id")
        .select(
            col("vec_id").alias("query_id"),
            posexplode(non_self_hits).alias("place", "hit"),
        )
        .selectExpr("query_id", "place + 1 as rank", "hit.vec_id", "hit.score")
    )


def _search_top_k(
    queries: DataFrame, data: DataFrame, k: int, tile_rows: int, tree_rows: int
) -> DataFrame:
    """Return each query's ranked top `k` rows, including self-matches."""
    if not (n_rows := data.count()):
        return _rank_hits(data.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    cell_index = CellIndex(data, min(math.ceil(n_rows / tree_rows), MAX_CELLS))

    def search_cells(routed_queries: DataFrame) -> DataFrame:
        query_groups, data_groups = _group_into_tiles(
            routed_queries, cell_index, tile_rows
        )
        return query_groups.cogroup(data_groups).applyInArrow(
            lambda query_block, data_block: search_tile(
                query_block, data_block, k, tree_rows
            ),
            _HITS_SCHEMA,
        )

    assigned_queries = materialize(cell_index.with_homes(queries))
    initial_hits = search_cells(
        assigned_queries.withColumns({"cell": col("home"), "known": lit(-math.inf)})
    )
    initial_hits = materialize(_rank_hits(initial_hits, k))
    kth_scores = initial_hits.filter(f"rank = {k}").selectExpr(
        "query_id as vec_id", "double(score) as known"
    )
    queries_with_bounds = assigned_queries.join(kth_scores, "vec_id", "left").fillna(
        -math.inf, "known"
    )
    queries_with_candidates = materialize(cell_index.with_rivals(queries_with_bounds))
    additional_hits = search_cells(
        queries_with_candidates.withColumn("cell", explode("rivals"))
    )
    return _rank_hits(initial_hits.drop("rank").unionByName(additional_hits), k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")
    )
    return first_per_key(valid_df, ["vec_id"], ["vector"])


def _group_into_tiles(
    routed_queries: DataFrame, cell_index: CellIndex, tile_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Group queries and data so that each query block is paired with every data block in its cell."""
    query_counts = np.zeros_like(cell_index.sizes)
    for cell, count in routed_queries.groupBy("cell").count().collect():
        query_counts[cell] = count
    n_query_blocks, n_data_blocks = (
        lit(np.ceil(row_counts / tile_rows).astype(np.int32))[col("cell")]
        for row_counts in (query_counts, cell_index.sizes)
    )

    def replicate_and_group(
        df: DataFrame,
        block_col: str,
        n_blocks: Column,
        other_block_col: str,
        n_other_blocks: Column,
    ):
        bucketed_df = df.filter(n_other_blocks > 0).withColumn(
            block_col, lane(n_blocks, "vec_id")
        )
        replicated_df = bucketed_df.withColumn(
            other_block_col, explode(sequence(lit(0), n_other_blocks - 1))
        )
        return replicated_df.groupBy("cell", "query_block", "data_block")

    query_df = routed_queries.select("cell", "vec_id", "vector", "known")
    data_df = cell_index.rows.select("cell", "vec_id", "vector")
    return (
        replicate_and_group(
            query_df, "query_block", n_query_blocks, "data_block", n_data_blocks
        ),
        replicate_and_group(
            data_df, "data_block", n_data_blocks, "query_block", n_query_blocks
        ),
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
