"""Exact top-k search by inner product with a pivot table.

Distances from every vector to a few pivots bound the distance between a query
and a vector from below (triangle inequality), and so their inner product from
above. Vectors near the same pivot are scored together, as one matrix product
with all queries that the bound leaves in; queries whose k-th best score no
vector of the group can reach are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table
from biomonitor.session import ship_package

PIVOTS = 16
PIVOT_SAMPLE = 2048
# Vectors and components that a task holds at most, and vectors per query block.
BLOCK = 65536
COMPONENTS = 1 << 22
PER_QUERY = 8
# Vectors scored at once, and those scored first to find good k-th scores.
GROUP = 512
FIRST = 4096
RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far apart: each next pivot is the one farthest from those chosen."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def scoring_order(table: np.ndarray) -> list[np.ndarray]:
    """Groups of vectors: a spread-out part in growing groups, which gives every
    query a good k-th score, then the others by their nearest pivot."""
    mixed = np.random.default_rng(0).permutation(len(table))
    first, rest = mixed[:FIRST], mixed[FIRST:]
    nearest = table[rest].argmin(axis=1)
    rest = rest[np.lexsort((table[rest, nearest], nearest))]
    cuts = [c for c in (64, 128, 256) if c < len(first)] + list(range(GROUP, len(first), GROUP))
    groups = np.split(first, cuts) + np.split(rest, range(GROUP, len(rest), GROUP))
    return [group for group in groups if len(group)]


def best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, places: np.ndarray,
         pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and score of each query's ``k`` best vectors.

    ``own`` and ``ids`` tell which vectors are the query itself; of equal
    scores the smaller of ``places`` wins.
    """
    table, to_pivots = pivot_distances(vectors, pivots), pivot_distances(queries, pivots)
    squares, query_squares = (vectors * vectors).sum(axis=1), (queries * queries).sum(axis=1)
    # Products of whole numbers are exact in single precision up to 2^24.
    if squares.max() * query_squares.max() < 2.0 ** 48:
        vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
    floor = np.full(len(queries), -np.inf, dtype=vectors.dtype)
    last = np.full(len(queries), -1)
    kept, waiting = [], 0

    def settle() -> None:
        """Cut the hits down to the ``k`` best of each query and raise its floor."""
        query, found, score = (np.concatenate(column) for column in zip(*kept))
        order = np.lexsort((places[found], -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == k - 1
        floor[query[full]], last[query[full]] = score[full], places[found[full]]
        kept[:] = [tuple(column[rank < k] for column in (query, found, score))]

    for group in scoring_order(table):
        near, far = table[group].min(axis=0), table[group].max(axis=0)
        apart = np.maximum(np.maximum(near - to_pivots, to_pivots - far).max(axis=1), 0)
        bound = (query_squares + squares[group].max() - apart * apart) / 2
        # Scores are whole numbers, so half a unit covers rounding in the bounds.
        asked = np.flatnonzero(bound >= floor - 0.5)
        scores = (queries if len(asked) == len(queries) else queries[asked]) @ vectors[group].T
        at, column = np.divmod(np.flatnonzero(scores >= floor[asked, None]), len(group))
        found, score, query = group[column], scores[at, column], asked[at]
        new = (ids[found] != own[query]) & ((score > floor[query]) | (places[found] < last[query]))
        kept.append((query[new], found[new], score[new]))
        waiting += np.count_nonzero(new)
        if waiting > k * len(queries) // 2:
            settle()
            waiting = 0
    settle()
    return kept[0]


def search(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its
    own: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, whole numbers as doubles. Ties
    go to the smaller id; fewer vectors give fewer rows. Queries and vectors
    of different lengths are not compared. Null vectors must be left out.

    Blocks of queries meet blocks of vectors, so no task holds more than one
    of each, and a task returns at most ``k`` rows per query.
    """
    ship_package(vectors.sparkSession)
    sample = [row[0] for row in vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("vector").collect()]
    pivots = {size: choose_pivots(np.array([v for v in sample if len(v) == size]))
              for size in {len(v) for v in sample}}
    block = max(PER_QUERY, min(block, COMPONENTS // max(pivots, default=1)))
    sides = [1 + vectors.count() // block, 1 + queries.count() // (block // PER_QUERY)]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        """Give each row its block, once for every block of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(sides[own])).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(sides[1 - own] - 1)))
        return df.select("vec_id", "vector", F.size("vector").alias("length"),
                         mine.alias("vs" if own == 0 else "qs"), others.alias("qs" if own == 0 else "vs"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return RESULT.empty_table()
        rows, query_rows = (t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
                            for t in (left, right))
        ids, own = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        places = np.empty(len(ids), np.int64)
        places[pa.compute.sort_indices(left["vec_id"], null_placement="at_start").to_numpy()] = np.arange(len(ids))
        points = pivots.get(rows.shape[1], np.zeros((1, rows.shape[1])))
        query, found, score = best(query_rows, own, rows, ids, places, points, k)
        return pa.table([right["vec_id"].take(pa.array(query)), left["vec_id"].take(pa.array(found)),
                         score.astype(np.int64)], schema=RESULT)

    # Few heavy groups: spread over more partitions than there are groups, they
    # seldom share a task.
    keys = ("length", "vs", "qs")
    parts = 4 * sides[0] * sides[1]
    hits = (dealt(vectors, 0).repartition(parts, *keys).groupBy(*keys)
            .cogroup(dealt(queries, 1).repartition(parts, *keys).groupBy(*keys))
            .applyInArrow(compare, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The nearest vectors of every 20th embedding, components scaled to
    whole 64ths. Embeddings that are null, or hold null or infinite or NaN
    components, take no part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    vectors = (read_table(spark, data_dir, "embeddings")
               .where(F.coalesce(sound, F.lit(False)) & (F.size("embedding") > 0))
               .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
                   "embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector")))
    return search(vectors, vectors.where(F.col("vec_id") % every == 0), k)
