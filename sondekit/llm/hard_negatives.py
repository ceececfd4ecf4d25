"""Hard negatives: rows of another label that score nearly as high with an anchor as its own positives.

The score of two vectors of whole numbers is their inner product.  Rows lie in lanes of bounded size (see
``lanes``), and each lane is packed into an R-tree by sort-tile-recursive order: a box holds the greatest and
least value of every coordinate, and so bounds every score below it.  An anchor takes a lane's leaves from a
queue by falling upper bound.  It skips boxes outside its score window and stops where no bound reaches the
k-th score it has, so nothing that could enter the result is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.llm import lanes
from sondekit.llm.common import cut

LEAF_ROWS = 64
FAN_OUT = 32
# Anchors that search together, to keep the gathered leaves within a few MB.
ANCHOR_STEP = 128
NOTHING = -(2 ** 62)

FOUND = "anchor_id long, positive_id long, high long, vec_id long, score long"


def tile_order(rows: np.ndarray, labels: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """Rows label by label, each label sorted by its widest coordinate, cut into slabs, and each slab tiled by the next."""
    widest = np.argsort(-rows.std(0), kind="stable")

    def tiles(index: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(index) // leaf)
        if leaves <= 1 or depth == len(widest):
            return [index]
        slabs = max(2, math.ceil(leaves ** (1 / (len(widest) - depth))))
        index, size = index[np.argsort(rows[index, widest[depth]], kind="stable")], -(-leaves // slabs) * leaf
        return [tile for at in range(0, len(index), size) for tile in tiles(index[at:at + size], depth + 1)]

    by_label = np.argsort(labels, kind="stable")
    starts = np.flatnonzero(np.diff(labels[by_label])) + 1
    return np.concatenate([tile for group in np.split(by_label, starts) for tile in tiles(group, 0)])


class Boxes:
    """The least and greatest value of every coordinate, and of the label, over runs of ``size`` rows or boxes."""

    def __init__(self, low: np.ndarray, high: np.ndarray, first: np.ndarray, last: np.ndarray, size: int):
        at = np.arange(0, len(low), size)
        self.low, self.high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        self.first, self.last = np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)

    def bounds(self, part: slice, asked: np.ndarray, labels: np.ndarray, same: bool, least: np.ndarray,
               most: np.ndarray) -> np.ndarray:
        """Upper bound of each anchor's score in each box of ``part``; ``NOTHING`` where no row there can count."""
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        low, high = self.low[part].T, self.high[part].T
        top, bottom = up @ high + down @ low, up @ low + down @ high
        first, last, own = self.first[part], self.last[part], labels[:, None]
        fits = (first <= own) & (own <= last) if same else (first != own) | (last != own)
        return np.where(fits & (top >= least[:, None]) & (bottom <= most[:, None]), top, NOTHING)


class Tree:
    """A lane's rows in tile order, with the boxes of its leaves and of groups of ``FAN_OUT`` leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        order = tile_order(rows, labels)
        # The last leaf is filled up with copies of its last row, which are never scored.
        short = -len(order) % LEAF_ROWS
        self.real = (np.arange(len(order) + short) < len(order)).reshape(-1, LEAF_ROWS)
        order = np.concatenate([order, np.full(short, order[-1])])
        self.ids, self.labels = ids[order].reshape(-1, LEAF_ROWS), labels[order].reshape(-1, LEAF_ROWS)
        self.rows = rows[order].reshape(len(self.ids), LEAF_ROWS, -1)
        self.leaves = Boxes(rows[order], rows[order], labels[order], labels[order], LEAF_ROWS)
        self.nodes = Boxes(self.leaves.low, self.leaves.high, self.leaves.first, self.leaves.last, FAN_OUT)

    def search(self, ids: np.ndarray, labels: np.ndarray, asked: np.ndarray, owner: np.ndarray, low: np.ndarray,
               high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores, shaped (windows, k), of the best rows of the same or of other labels in each window.

        Window ``i`` belongs to anchor ``owner[i]`` and takes scores from ``low[i]`` to ``high[i]``."""
        best_ids, best = np.zeros((len(owner), k), np.int64), np.full((len(owner), k), NOTHING, self.rows.dtype)
        need, most = low.copy(), np.full(len(asked), NOTHING, self.rows.dtype)
        np.maximum.at(most, owner, high)

        def least() -> np.ndarray:
            lowest = np.full(len(asked), -NOTHING, self.rows.dtype)
            np.minimum.at(lowest, owner, need)
            return lowest

        wanted = least()
        bounds = np.full((len(asked), len(self.ids)), NOTHING, self.rows.dtype)
        for node, reached in enumerate(self.nodes.bounds(slice(None), asked, labels, same, wanted, most).T > NOTHING):
            part = slice(node * FAN_OUT, (node + 1) * FAN_OUT)
            bounds[reached, part] = self.leaves.bounds(part, asked[reached], labels[reached], same, wanted[reached], most[reached])
        queue = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(asked))
        for step in range(len(self.ids)):
            leaf = queue[active, step]
            going = (bounds[active, leaf] > NOTHING) & (bounds[active, leaf] >= wanted[active])
            active, leaf = active[going], leaf[going]
            if not len(active):
                break
            scores = np.matmul(self.rows[leaf], asked[active, :, None])[..., 0]
            counts = self.real[leaf] & (self.ids[leaf] != ids[active, None]) & ((self.labels[leaf] == labels[active, None]) == same)
            scores[~counts] = NOTHING
            place = np.full(len(asked), -1)
            place[active] = np.arange(len(active))
            windows = np.flatnonzero(place[owner] >= 0)
            scores = scores[place[owner[windows]]]
            scores = np.where((scores >= need[windows, None]) & (scores <= high[windows, None]), scores, NOTHING)
            hit = (scores > NOTHING).any(1)
            windows, scores = windows[hit], np.concatenate([best[windows[hit]], scores[hit]], axis=1)
            found = np.concatenate([best_ids[windows], self.ids[leaf[place[owner[windows]]]]], axis=1)
            keep = np.lexsort((found, -scores), axis=1)[:, :k]
            best_ids[windows], best[windows] = np.take_along_axis(found, keep, 1), np.take_along_axis(scores, keep, 1)
            need[windows] = np.maximum(need[windows], best[windows, -1])
            wanted = least()
        return best_ids, best


def _build(rows: pa.Table) -> Tree:
    return Tree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), lanes.matrix(rows["v"]))


def _answerer(k: int, same: bool):
    """A function that searches a lane's tree for the windows of a table of anchors."""
    def answer(tree: Tree, table: pa.Table) -> pa.RecordBatch:
        asked, windows = lanes.matrix(table["v"]), table["windows"].combine_chunks()
        owner = np.repeat(np.arange(table.num_rows), np.diff(windows.offsets.to_numpy()))
        positive, low, high = (windows.flatten().field(name).to_numpy() for name in ("positive_id", "low", "high"))
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        exact = float(np.abs(tree.rows).max()) * float(np.abs(asked).max(initial=0)) * asked.shape[1] < 2 ** 52
        kind = np.float64 if exact else np.int64  # both exact, the first much faster
        tree.rows, asked, bounds = tree.rows.astype(kind, copy=False), asked.astype(kind), (low.astype(kind), high.astype(kind))
        out = []
        for at in range(0, table.num_rows, ANCHOR_STEP):
            mine, own = slice(at, at + ANCHOR_STEP), (owner >= at) & (owner < at + ANCHOR_STEP)
            found, best = tree.search(ids[mine], labels[mine], asked[mine], owner[own] - at, *(b[own] for b in bounds), k, same)
            real = best > NOTHING
            of = np.flatnonzero(own)[np.nonzero(real)[0]]
            out.append((ids[owner[of]], positive[of], high[of], found[real], best[real].astype(np.int64)))
        names = [field.split()[0] for field in FOUND.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*out)], names)

    return answer


def _best(rows: DataFrame, asked: DataFrame, count: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows of every window with their ``rank``: first from the anchor's own lane, then from all others."""
    visit = lambda anchors: lanes.search(rows, anchors, count, _build, _answerer(k, same), FOUND)
    first = cut(visit(asked))
    window = ["anchor_id", "positive_id"]
    reached = (first.groupBy(*window).agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") == k)
               .groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("positive_id", "kth"))).alias("kth")))
    raised = F.transform("windows", lambda w: w.withField("low", F.greatest(w["low"], F.try_element_at("kth", w["positive_id"]))))
    onward = (asked.join(reached, F.col("vec_id") == F.col("anchor_id"), "left").withColumn("windows", raised)
              .drop("anchor_id", "kth"))
    rank = F.row_number().over(Window.partitionBy(*window).orderBy(F.desc("score"), "vec_id"))
    return first.union(visit(lanes.elsewhere(onward, count))).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, lane_rows: int = lanes.LANE_ROWS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` holds ``vec_id``, ``label`` and ``v``, whole numbers all; ``anchor`` says which rows are anchors.
    An anchor's positives are its best other rows of the same label.  For each of them the best rows of other
    labels count whose score is from ``low_percent`` of the positive's up to the positive's.  Ties go to the
    smaller id.  Rows with a null take no part, nor do empty vectors; of rows with the same id the least counts;
    vectors of different lengths never meet.  Fewer candidates give fewer rows; a positive score below zero
    has an empty window.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: x.isNotNull()))
    one = cut(vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "v")).alias("row"))
              .select("vec_id", "row.*"))
    dealt, count = lanes.in_lanes(one, lane_rows)
    everything = F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(NOTHING // 2).alias("low"), F.lit(-NOTHING // 2).alias("high"))
    anchors = dealt.where(anchor).withColumn("windows", F.array(everything))
    liked = cut(_best(dealt, anchors, count, positives, same=True))
    least = F.ceil(F.col("score") * low_percent / 100).cast("long")
    windows = (liked.groupBy("anchor_id")
               .agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), least.alias("low"), F.col("score").alias("high"))).alias("windows")))
    asked = dealt.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    return _best(dealt, asked, count, negatives, same=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"))
