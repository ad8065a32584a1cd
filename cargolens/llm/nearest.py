"""Nearest vectors by blocks: small integers rule most pairs out, floats settle the rest.

Vectors are rounded to eight-bit integers with a scale of their own, and the length of
each vector's rounding error is kept.  The product of two integer blocks then bounds the
distance of every pair in them from both sides.  Only pairs whose lower bound is within
reach of a query's current neighbours are computed on the original vectors, and a heap
per query keeps the best.  No neighbour is missed: the bounds are strict.
"""

from __future__ import annotations

import heapq
import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.sinks.files import stored

# Vectors of each side in one task, and candidates bounded at a time.
QUERY_TILE, CANDIDATE_TILE, BLOCK = 1024, 16384, 2048


def usable(vector: Column) -> Column:
    """Neither null, empty or zero, nor holding a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(x, F.lit(0))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit integers, each row's scale, and the length of each row's rounding error."""
    scales = np.abs(vectors).max(1, keepdims=True) / 127
    integers = np.rint(vectors / scales).astype(np.int8)
    return integers, scales, np.linalg.norm(vectors - integers * scales, axis=1)


def distance_bounds(queries: tuple, candidates: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between two quantised blocks."""
    (q, q_scale, q_error), (c, c_scale, c_error) = queries, candidates
    # Products of small integers are exact in floating point, where matrix products are fast.
    products = (q.astype(np.float64) @ c.astype(np.float64).T) * q_scale * c_scale.T
    squares = [((v * s) ** 2).sum(1) for v, s in ((q.astype(np.float64), q_scale), (c.astype(np.float64), c_scale))]
    rounded = np.sqrt(np.maximum(squares[0][:, None] + squares[1] - 2 * products, 0))
    # The slack covers floating-point error in the subtraction above.
    error = q_error[:, None] + c_error + 1e-7 * np.sqrt(squares[0][:, None] + squares[1])
    return rounded - error, rounded + error


def nearest_in_tile(queries: tuple, candidates: tuple, k: int) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest candidates of each query: (distance, id), nearest first.

    Both sides are (row numbers, ids, vectors); a row is no candidate of its own.
    """
    q_rows, _, q_vectors = queries
    heaps: list[list] = [[] for _ in q_rows]
    worst = np.full(len(q_rows), np.inf)
    q_quantised = quantised(q_vectors)
    for start in range(0, len(candidates[0]), BLOCK):
        rows, ids, vectors = (part[start : start + BLOCK] for part in candidates)
        low, high = distance_bounds(q_quantised, quantised(vectors))
        own = q_rows[:, None] == rows
        high[own] = np.inf
        if len(rows) > k:
            worst = np.minimum(worst, np.partition(high, k - 1, axis=1)[:, k - 1])
        for i, near in enumerate((low <= worst[:, None]) & ~own):
            if near.any():
                distances = np.sqrt(((vectors[near] - q_vectors[i]) ** 2).sum(1))
                heaps[i] = heapq.nsmallest(k, chain(heaps[i], zip(distances.tolist(), ids[near].tolist())))
                if len(heaps[i]) == k:
                    worst[i] = min(worst[i], heaps[i][-1][0])
    return heaps


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows, by Euclidean distance, of every row that is a query.

    Returns ``(query_id, rank, id, distance)``, nearest first and equal distances by
    smaller id; all candidates if there are fewer than ``k``.  Every other row of
    ``vectors`` is a candidate, copies of the query included.  Rows with a null id, and
    vectors that are null, empty, zero or hold a null or non-finite component, take no
    part; vectors of different lengths are never compared.  A row that repeats a query's
    id is a query of its own, so its ranks occur again.  Other columns are ignored.

    Both sides are dealt into tiles of bounded size and each pair of tiles is one group,
    so work is spread evenly whatever the values are.
    """
    # Single-precision vectors travel as they are, in half the space, and are widened where they are compared.
    single = vectors.schema[vector_col].dataType == T.ArrayType(T.FloatType())
    vector = F.col(vector_col).cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
    # Written with their numbers: a row keeps its own through any later retry.
    rows = stored(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn(
        "row", F.monotonically_increasing_id()), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, query_tiles = math.ceil(n / CANDIDATE_TILE), math.ceil(n_queries / QUERY_TILE)
    size, place = F.size("vector").alias("size"), F.xxhash64("row")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    candidates = rows.select("row", "id", "vector", size, F.pmod(place, F.lit(max(tiles, 1))).cast("int").alias("tile"),
                             every(query_tiles).alias("query_tile"))
    # New names for the same columns: both sides come from one table, and Spark drops columns that they share.
    queries = rows.where("is_query").select(
        *(F.col(c).alias(c) for c in ("row", "id", "vector")), size, every(tiles).alias("tile"),
        F.pmod(place, F.lit(max(query_tiles, 1))).cast("int").alias("query_tile"))

    def side(table: pa.Table) -> tuple:
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return table["row"].to_numpy(), table["id"].to_numpy(), flat.reshape(len(table), -1).astype(float)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            queries = side(left)
            best = nearest_in_tile(queries, side(right), k)
            found = [(row, id_, *pair) for row, id_, pairs in zip(*queries[:2], best) for pair in pairs]
        columns = zip(*found) if found else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["row", "query_id", "distance", "id"])

    key = ["size", "tile", "query_tile"]
    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(
        search, "row long, query_id long, distance double, id long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
