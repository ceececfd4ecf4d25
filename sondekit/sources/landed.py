"""Landed files: the latest version of each path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_landing(files: DataFrame, path_col: str = "file_path", time_col: str = "landed_at",
                   content_col: str = "content") -> DataFrame:
    """One row per path: the content of its latest landing.

    An aggregate rather than a window, so each map task keeps only its own
    latest copy of a path before the shuffle (partial aggregation).  Two
    landings at the same instant resolve to the larger content, so the pick
    does not depend on the order rows arrive in.
    """
    return (files.groupBy(path_col)
            .agg(F.max(F.struct(F.col(time_col).alias("t"), F.col(content_col).alias("c"))).alias("_latest"))
            .select(path_col, F.col("_latest.t").alias(time_col), F.col("_latest.c").alias(content_col)))
