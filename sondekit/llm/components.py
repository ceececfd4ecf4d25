"""Connected components of a large graph by alternating stars, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondekit.llm.common import cut


def _to_least(links: DataFrame, keep: str) -> DataFrame:
    """Each node's neighbours (``keep`` says which) linked to the least node of its neighbourhood.

    The least is found by a partial aggregate and joined back, so a node with very many neighbours
    is never gathered, and adaptive execution can split its rows."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable, for every linked node that is not a root itself.

    ``links`` has columns ``a`` and ``b``, integers, in any direction; loops and repeats do no harm.
    """
    both = lambda df: df.union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sum_up = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    stars = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := sum_up(stars)) != before:
        before = now
        # Large star: larger neighbours hang on the least; small star: so do the node and its smaller ones.
        large = _to_least(both(stars), "b > a").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("s")).select("s.a", "s.b")
        stars = cut(small.where("a <> b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
