"""Continuous ingest of observed sounding files as they land.

Every landing of a path is logged with its batch; the levels parsed from a
batch's latest landing of each path are written beside it.  The current
table keeps, per path, only the levels of its latest landing (ties between
equal landing times go to the later batch), so an older landing arriving
late changes nothing, and the result equals the batch ingest of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sondekit.sources import files
from sondekit.sources.landed import latest_landing
from sondekit.streaming.tables import FILES_PER_BATCH, run_folder, stream_path

LANDED_FILE_SCHEMA = "file_path string, landed_at timestamp, content string"


def _write_batch_partition(df: DataFrame, path: str) -> None:
    """Append one batch's rows, replacing a partition left by an earlier attempt of the same batch."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def apply_observed_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Log the batch's latest landing per path and the levels parsed from it."""
    latest = latest_landing(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        _write_batch_partition(latest.select("file_path", "landed_at", "batch_id"), f"{table_dir}/landings")
        levels = files.observed_levels(latest.drop("batch_id")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_batch_partition(levels, f"{table_dir}/levels")
    finally:
        latest.unpersist()


def start_observed_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the stream over a folder where Parquet files of landed soundings arrive."""
    stream = (spark.readStream.schema(LANDED_FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: apply_observed_batch(df, bid, table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_observed_levels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table: per path, only the levels of its latest applied landing."""
    landings = spark.read.parquet(f"{table_dir}/landings")
    newest = (landings.groupBy("file_path")
              .agg(F.max(F.struct("landed_at", "batch_id")).alias("_n"))
              .select("file_path", F.col("_n.landed_at").alias("landed_at"), F.col("_n.batch_id").alias("batch_id")))
    levels = spark.read.parquet(f"{table_dir}/levels")
    return levels.join(newest, ["file_path", "landed_at", "batch_id"], "left_semi").select(*files.OBSERVED_COLUMNS)


def run_observed_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process everything that has landed so far, then return the current table."""
    start_observed_ingest(spark, source_dir, table_dir, checkpoint_dir, files_per_batch).awaitTermination()
    return current_observed_levels(spark, table_dir)


def run_observed_ingest_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``obs_files`` table read as a stream, as the table of levels it leaves."""
    run = run_folder(spark, "observed-ingest")
    return run_observed_ingest(spark, stream_path(base_dir, "obs_files"), f"{run}/table", f"{run}/checkpoint")
