"""Split documents into contiguous shards whose largest is as small as can be, copies kept together.

Equal texts form one atomic group.  Groups stand in the order of their text's digest, so a
shard is a range of digests.  The smallest feasible capacity is found by binary search, each
candidate checked by filling shards greedily.  The check only asks for the last group that
ends at or before a byte position; it runs on the driver over a histogram of group ends of
bounded size, and Spark refines the histogram just where the answer still depends on it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondekit.llm.common import cut, number_within
from sondekit.sources.tables import read_table

SHARDS = 8
# Histogram cells that one refinement brings to the driver.
CELLS = 16384


class GroupEnds:
    """Where groups end on the line of all bytes: the first, the last and the number of ends in each cell."""

    def __init__(self, ends: DataFrame, total: int):
        self.ends, self.cells = ends, []
        self.refine([(0, total)])

    def refine(self, windows: list[tuple[int, int]]) -> None:
        """Replace the cells inside ``windows``, as (after, up to) positions, by finer ones."""
        step = max(1, -(-sum(b - a for a, b in windows) // CELLS))
        inside, window = F.lit(False), F.lit(0)
        for i, (a, b) in enumerate(windows):
            here = (F.col("end") > a) & (F.col("end") <= b)
            inside, window = inside | here, F.when(here, i).otherwise(window)
        found = (self.ends.where(inside).groupBy(window.alias("w"), F.floor(F.col("end") / step).alias("c"))
                 .agg(F.min("end").alias("first"), F.max("end").alias("last"), F.count("*").alias("n")).collect())
        kept = [c for c in self.cells if not any(a < c[0] and c[1] <= b for a, b in windows)]
        self.cells = sorted(kept + [(r["first"], r["last"], r["n"]) for r in found])
        self.firsts, self.lasts = [c[0] for c in self.cells], [c[1] for c in self.cells]

    def at_or_before(self, position: int) -> tuple[int, int]:
        """The least and the greatest that the last end up to ``position`` can be; the least is a real end."""
        i = bisect_right(self.firsts, position) - 1
        if i < 0:
            return 0, 0
        first, last, n = self.cells[i]
        if position >= last:
            return last, last
        return (first, first) if n <= 2 else (first, position)

    def next_after(self, position: int) -> int:
        """A real end behind ``position``, the nearest that is known."""
        i = bisect_right(self.lasts, position)
        return self.firsts[i] if self.firsts[i] > position else self.lasts[i]

    def window_of(self, low: int, high: int) -> tuple[int, int] | None:
        """The range of positions whose cells hold unknown ends between two positions."""
        open_cells = [c for c in self.cells[bisect_left(self.lasts, low):bisect_right(self.firsts, high)] if c[2] > 2]
        return (open_cells[0][0] - 1, open_cells[-1][1]) if open_cells else None


def fill(ends: GroupEnds, total: int, capacity: int, shards: int, start: int = 0, best: bool = False) -> list[int]:
    """Positions after each greedily filled shard, by the least (or, with ``best``, greatest) possible ends."""
    positions = []
    for _ in range(shards):
        start = ends.at_or_before(min(total, start + capacity))[best]
        positions.append(start)
    return positions


def least(low: int, high: int, holds) -> int:
    """The smallest value in low..high for which a monotone condition holds; it holds for ``high``."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if holds(middle) else (middle + 1, high)
    return low


def smallest_capacity(ends: GroupEnds, total: int, largest: int, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold every group."""
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    while True:
        high = least(low, high, lambda c: fill(ends, total, c, shards)[-1] >= total)
        low = least(low, high, lambda c: fill(ends, total, c, shards, best=True)[-1] >= total)
        if low == high:
            return low
        spans = zip([0, *fill(ends, total, low, shards)], [0, *fill(ends, total, high, shards, best=True)])
        windows: list[tuple[int, int]] = []
        for a, b in sorted(filter(None, (ends.window_of(a + low, b + high) for a, b in spans))):
            if windows and a <= windows[-1][1]:
                a, b = windows[-1][0], max(b, windows.pop()[1])
            windows.append((a, b))
        ends.refine(windows)


def cut_positions(ends: GroupEnds, total: int, capacity: int, shards: int) -> list[int]:
    """The inner cuts: each shard takes an even share of what is left where the rest still fits ``capacity``.

    Filling to capacity every time would leave the last shards empty when one group is larger than a share.
    """
    start, cuts = 0, []
    for left in range(shards, 1, -1):
        if start >= total:
            break
        even = ends.at_or_before(start + -(-(total - start) // left))[0]
        even = even if even > start else ends.next_after(start)
        fits = even - start <= capacity and fill(ends, total, capacity, left - 1, even)[-1] >= total
        start = even if fits else ends.at_or_before(start + capacity)[0]
        cuts.append(start)
    return cuts


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus one, for a separator.  A null text counts as empty and
    stays with the empty ones.  Repeated rows and null ids are kept; with fewer groups than shards,
    the last shards stay empty; an empty table gives no rows.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = cut(documents.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes")).withColumn("range", F.substring("digest", 1, 3))
    # 4096 ranges of digests, whatever the number of groups.
    ranges = groups.groupBy("range").agg(F.sum("bytes").alias("held"), F.max("bytes").alias("largest"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    upto = Window.partitionBy("range").orderBy("digest").rowsBetween(Window.unboundedPreceding, 0)
    ends = cut(groups.withColumn("upto", F.sum("bytes").over(upto)).join(offsets, "range")
               .select("digest", "bytes", (F.col("offset") + F.col("upto")).alias("end")))
    total, largest = ends.agg(F.max("end"), F.max("bytes")).first()
    shard = F.lit(0)
    if total:
        known = GroupEnds(ends, total)
        cuts = cut_positions(known, total, smallest_capacity(known, total, largest, shards), shards)
        for last in ends.where(F.col("end").isin(cuts) & (F.col("end") < total)).select("digest").collect():
            shard = shard + (F.col("digest") > last["digest"]).cast("int")
    return number_within(rows.withColumn("shard", shard.cast("int")), "shard", "slot").drop("digest")


def run_sharding(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes.

    ``law`` names what is kept even; ``grown_shard`` stays null, since a shard count that grows
    moves the cuts."""
    return shard_documents(read_table(spark, base_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
