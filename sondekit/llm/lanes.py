"""Vectors in lanes of bounded size, each searched by one task, and queries that stream past them.

A lane's vectors are sent to its task once, however many queries there are.  Queries follow in the order
of the sort, batch by batch, so a task holds one lane and one batch of queries at a time.  A query first
visits the lane that it lies in; the k-th score found there goes with it to all other lanes, which send
back only rows that can still count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondekit.llm.common import cut

LANE_ROWS = 65536
# Rows that show along which coordinates lanes are cut; they change the speed, never the result.
SAMPLE_ROWS = 4096


def in_lanes(vectors: DataFrame, lane_rows: int) -> tuple[DataFrame, int]:
    """``vectors`` (``vec_id``, ``v`` and others) with ``terms``, the length of ``v``, and ``lane``, and how many lanes there are.

    Lanes have about equal sizes, and rows on the same side of the widest coordinates' medians lie together."""
    rows = vectors.count()
    lanes = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // lane_rows))
    every = max(1, rows // SAMPLE_ROWS)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("v").limit(2 * SAMPLE_ROWS).collect()
    size = max((len(r["v"]) for r in sample), default=0)
    seen = np.array([r["v"] for r in sample if len(r["v"]) == size], float).reshape(-1, size or 1)
    widest = np.argsort(-seen.std(0), kind="stable")[:lanes.bit_length()] if size else []
    sides = [F.coalesce(F.get("v", F.lit(int(i))) >= float(np.median(seen[:, i])), F.lit(False)).cast("int") for i in widest]
    dealt = cut(vectors.withColumn("terms", F.size("v")).repartitionByRange(lanes, "terms", *sides, "vec_id")
                .withColumn("lane", F.spark_partition_id()))
    return dealt, 1 + (dealt.agg(F.max("lane")).first()[0] or 0)


def elsewhere(asked: DataFrame, lanes: int) -> DataFrame:
    """Each query once for every lane but its own."""
    others = F.filter(F.sequence(F.lit(0), F.lit(lanes - 1)), lambda lane: lane != F.col("lane"))
    return asked.withColumn("lane", F.explode(others))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search(rows: DataFrame, asked: DataFrame, lanes: int, build: Callable[[pa.Table], object],
           answer: Callable[[object, pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``answer(build(the lane's rows), queries)`` gives for the queries sent to each lane.

    ``asked`` has the columns of ``rows`` and may have more."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, held, index = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([table[name].to_numpy() for name in ("terms", "lane", "asking")], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                part = table.slice(start, end - start)
                if lane != tuple(keys[start, :2]):
                    lane, held, index = tuple(keys[start, :2]), [], None
                if not keys[start, 2]:
                    held.append(part)
                elif held or index:
                    if held:
                        held, index = [], build(pa.concat_tables(held))
                    yield answer(index, part)

    both = rows.withColumn("asking", F.lit(0)).unionByName(asked.withColumn("asking", F.lit(1)), allowMissingColumns=True)
    return (both.repartition(lanes, "terms", "lane").sortWithinPartitions("terms", "lane", "asking")
            .mapInArrow(visit, schema))
