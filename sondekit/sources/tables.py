"""Landed Parquet tables, one folder per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sondekit.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table in a UTC session; Catalyst prunes columns and pushes filters into the scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))
