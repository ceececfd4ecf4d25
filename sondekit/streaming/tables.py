"""Landed tables as stream sources, and the folders in which a run keeps its progress and its tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from sondekit.session import checkpoint_root, ensure_utc

# Landed Parquet files a micro-batch takes at most; the file source hands them out oldest first.
FILES_PER_BATCH = 1000


def stream_path(base_dir: str, name: str) -> str:
    """A landed table's path for ``readStream``: as a pattern it may be a folder or a single file."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run inside the shared checkpoint folder, in a UTC session."""
    ensure_utc(spark)
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"
