"""Column helpers checked against plain Python on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sondekit.functions.numeric import latest_first_order


def test_latest_first_order_matches_tuple_order(spark):
    rng = random.Random(11)
    base = datetime(2024, 1, 1)
    ids = [-(2 ** 63), -5, -1, 0, 1, 7, 2 ** 63 - 1]
    rows = []
    for group in range(40):
        for _ in range(rng.randint(1, 6)):
            t = base + timedelta(seconds=rng.choice([0, 1, 3600]), microseconds=rng.choice([0, 1]))
            rows.append((group, t, rng.choice(ids + [rng.randint(-10 ** 12, 10 ** 12)]), len(rows)))
    df = spark.createDataFrame(rows, "g int, t timestamp, id long, row int")
    for smaller_first in (True, False):
        order = latest_first_order("t", "id", smaller_id_first=smaller_first)
        got = {r.g: r.row for r in df.groupBy("g").agg(F.max_by("row", order).alias("row")).collect()}
        want = {}
        for g, t, i, row in rows:
            key = (t, -i if smaller_first else i)
            if g not in want or key > want[g][0]:
                want[g] = (key, row)
        # Rows with the same time and id are interchangeable; compare their keys.
        by_row = {row: (t, i) for _, t, i, row in rows}
        assert {g: by_row[r] for g, r in got.items()} == {g: by_row[r] for g, (_, r) in want.items()}
