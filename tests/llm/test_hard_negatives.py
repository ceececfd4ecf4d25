"""Hard negatives against scoring every row with every anchor, on made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sondekit.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, v array<long>, score string"


def every_pair(rows, positives, negatives, low_percent):
    """The definition, anchor by anchor, over all rows; anchors are the ids divisible by 3."""
    rows = {i: (label, v) for i, label, v, _ in reversed(rows) if None not in (i, label, v) and v and None not in v}
    out = []
    for anchor in (i for i in rows if i % 3 == 0):
        own, q = rows[anchor]
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i, label) for i, (label, v) in rows.items() if i != anchor and len(v) == len(q))
        for good, positive, _ in [s for s in scores if s[2] == own][:positives]:
            fits = [(i, -s) for s, i, label in scores if label != own and low_percent * -good <= 100 * -s <= 100 * -good]
            out += [(anchor, positive, rank, i, -good, s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, size", [(3, 4), (200, 6)])
def test_equals_scoring_every_pair(spark, spread, size):
    draw = random.Random(size)
    rows = [(i, draw.choice([0, 0, 0, 1, 7]), [draw.randint(-spread, spread) + 2 for _ in range(size)], "kept out") for i in range(900)]
    # Odd rows: nulls, no components, another length, the same vector many times.
    rows += [(None, 1, [1] * size, ""), (901, None, [1] * size, ""), (903, 1, None, ""), (906, 1, [], ""), (909, 1, [None] * size, ""),
             (912, 1, [5, 5], ""), (915, 0, [4, 5], ""), (916, 1, [3, 5], "")]
    rows += [(1000 + i, i % 2, [9] * size, "") for i in range(300)]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 3 == 0, positives=3, negatives=4, lane_rows=100)
    assert sorted(map(tuple, found.collect())) == every_pair(rows, 3, 4, 80)


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 3 == 0).count() == 0
