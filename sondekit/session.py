"""Session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app: str = "sondekit", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the library's settings.

    ``master`` is left to ``spark-submit`` when not given; pass ``local[*]``
    for a local run.  ``shuffle_partitions`` is set only when given, so a
    cluster keeps its own sizing.  ``checkpoint_dir`` is the shared folder for
    checkpoints, unless ``spark.checkpoint.dir`` names it already.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are UTC throughout; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and state tables.

    Read from ``spark.checkpoint.dir``, else from the running context.  Where neither
    names one, a session in a single process makes a folder of its own.  On a cluster
    that is an error: a folder on one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not root and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and state")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="sondekit-checkpoints-"))
    return (root or sc.getCheckpointDir()).rstrip("/")
