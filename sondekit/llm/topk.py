"""Exact highest-scoring neighbours of a query set, pruning whole blocks of rows by score bounds.

The score of two integer vectors is their inner product, each dimension being a term.  Rows lie in
lanes of bounded size that every query visits, its own first (see ``lanes``).  In a lane, rows
are put in an order that keeps alike rows together and cut into blocks, each with a forward index
(its rows) and the greatest and least value of each term.  A query's bound for a block is the sum
of what each term can add at most.  It takes the blocks by falling bound and stops at the first
whose bound is under its k-th score so far, so nothing that could enter the result is skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondekit.llm import lanes
from sondekit.llm.common import cut
from sondekit.sources.tables import read_table

BLOCK_ROWS = 64
# Queries scored together, to keep the gathered blocks within a few MB.
QUERY_STEP = 128
NOTHING = -(2 ** 62)

RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector is null or has a null or non-finite one."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def locality_order(rows: np.ndarray) -> np.ndarray:
    """An order with alike rows side by side: by nearest of a few evenly taken rows, then by closeness to it."""
    pivots = rows[:: max(1, len(rows) // (2 * math.isqrt(len(rows)) + 1))]
    scores = rows @ pivots.T - (pivots * pivots).sum(1) / 2
    return np.lexsort((-scores.max(1), scores.argmax(1)))


class Blocks:
    """A lane's rows in blocks of alike ones, each with the greatest and least value of every term."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = locality_order(rows.astype(np.float64))
        # The last block is filled up with copies of its last row, which are never scored.
        short = -len(order) % BLOCK_ROWS
        self.real = (np.arange(len(order) + short) < len(order)).reshape(-1, BLOCK_ROWS)
        order = np.concatenate([order, np.full(short, order[-1])])
        self.ids, self.rows = ids[order].reshape(-1, BLOCK_ROWS), rows[order].reshape(-1, BLOCK_ROWS, rows.shape[1])
        self.top, self.low = self.rows.max(1), self.rows.min(1)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores, shaped (queries, k), of each query's best rows that score ``least`` or more; ties go to the smaller id."""
        exact = float(np.abs(self.rows).max()) * float(np.abs(queries).max()) * queries.shape[1] < 2 ** 52
        kind = np.float64 if exact else np.int64  # both exact, the first much faster
        self.rows, self.top, self.low = (x.astype(kind, copy=False) for x in (self.rows, self.top, self.low))
        rows, queries, need = self.rows, queries.astype(kind), least.astype(kind)
        best_ids, best = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), NOTHING, kind)
        for at in range(0, len(queries), QUERY_STEP):
            part = slice(at, at + QUERY_STEP)
            q, own = queries[part], query_ids[part]
            bounds = np.maximum(q, 0) @ self.top.T + np.minimum(q, 0) @ self.low.T
            visits = np.argsort(-bounds, axis=1, kind="stable")
            active = np.arange(len(q))
            for step in range(len(rows)):
                block = visits[active, step]
                going = bounds[active, block] >= need[at + active]
                active, block = active[going], block[going]
                if not len(active):
                    break
                scores = np.matmul(rows[block], q[active, :, None])[..., 0]
                found = self.ids[block]
                scores[~self.real[block] | (found == own[active, None]) | (scores < need[at + active, None])] = NOTHING
                found = np.concatenate([best_ids[at + active], found], axis=1)
                scores = np.concatenate([best[at + active], scores], axis=1)
                keep = np.lexsort((found, -scores), axis=1)[:, :k]
                best_ids[at + active] = np.take_along_axis(found, keep, 1)
                best[at + active] = np.take_along_axis(scores, keep, 1)
                need[at + active] = np.maximum(need[at + active], best[at + active, -1])
        return best_ids, best


def _build(rows: pa.Table) -> Blocks:
    return Blocks(rows["vec_id"].to_numpy(), lanes.matrix(rows["v"]))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, lane_rows: int = lanes.LANE_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    Both tables hold ``vec_id`` and ``v``, an array of whole numbers.  Rows with a null id or
    vector take no part.  A row never matches a query of its own id, a query id that is repeated
    counts once, vectors of another length are no candidates, and ties go to the smaller id.
    Fewer candidates than ``k`` give fewer rows.
    """
    usable = F.col("v").isNotNull() & F.col("vec_id").isNotNull() & (F.size("v") > 0)
    rows, count = lanes.in_lanes(vectors.where(usable).select("vec_id", "v"), lane_rows)

    def answer(blocks: Blocks, asked: pa.Table) -> pa.RecordBatch:
        ids, best = blocks.best(asked["vec_id"].to_numpy(), lanes.matrix(asked["v"]), asked["least"].to_numpy(), k)
        real = best > NOTHING
        query_ids = np.broadcast_to(asked["vec_id"].to_numpy()[:, None], best.shape)
        return pa.RecordBatch.from_arrays([pa.array(query_ids[real]), pa.array(ids[real]), pa.array(best[real].astype(np.int64))],
                                          ["query_id", "vec_id", "score"])

    visit = lambda asked: lanes.search(rows, asked, count, _build, answer, RESULT)
    # A query that is no row itself starts in any lane.
    homes = rows.groupBy("vec_id", "terms").agg(F.min("lane").alias("lane"))
    asked = (queries.where(usable).groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("terms", F.size("v"))
             .join(homes, ["vec_id", "terms"], "left")
             .withColumn("lane", F.coalesce("lane", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")))
             .withColumn("least", F.lit(NOTHING // 2)))
    first = cut(visit(asked))
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") == k)
    onward = (asked.join(reached, F.col("vec_id") == F.col("query_id"), "left").withColumn("least", F.greatest("least", "kth"))
              .select(asked.columns))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.union(visit(lanes.elsewhere(onward, count))).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
