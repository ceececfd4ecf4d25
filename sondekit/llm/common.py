"""Helpers the text operators share: cutting lineage and numbering rows without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondekit.session import checkpoint_root

# Rows that one window partition numbers.
ROWS_PER_CELL = 4096


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later jobs
    neither recompute it nor depend on an executor that may be lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def number_within(kept: DataFrame, group: str, into: str) -> DataFrame:
    """``into``: a gapless number from 0 for every row of its ``group``.

    ``kept`` must come from ``cut``: the row numbers follow the stored rows.  A group of any
    size is numbered in cells of at most ``ROWS_PER_CELL`` rows, and a cell's first number is
    the sum of the sizes of the cells before it.
    """
    rows = (kept.withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_cell", F.floor(F.col("_row") / ROWS_PER_CELL)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
             .select(F.col(group).alias("_group"), F.col("_cell").alias("_of"),
                     F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    place = F.row_number().over(Window.partitionBy(group, "_cell").orderBy("_row")) - 1
    return (rows.withColumn("_place", place)
            .join(cells, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
            .withColumn(into, F.col("_first") + F.col("_place"))
            .select(*kept.columns, into))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes for ``df`` to have no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
