"""Numbering of station lists of any length."""

from __future__ import annotations

from pyspark.sql import functions as F

from sondekit.sources.stations import in_file_order


def test_a_long_list_with_gaps_is_numbered_in_file_order(spark):
    # Made-up lines: every third number is missing.
    lines = spark.range(150_001).where(F.col("id") % 3 != 0).select(F.col("id").alias("line_no"))
    numbered = in_file_order(lines.repartition(7))
    assert numbered.agg(F.max("station_ord")).first()[0] == numbered.count() == 100_000
    order = numbered.orderBy("line_no").select("station_ord").toPandas().station_ord
    assert order.tolist() == list(range(1, 100_001))
