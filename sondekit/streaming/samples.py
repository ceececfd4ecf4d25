"""Boundary-layer diagnostics kept current as model samples land.

Samples are appended to a log partitioned by init date and batch.  For each
micro-batch, the soundings it touches are recomputed from all their logged
samples (the latest fetch of each sample wins, so a re-fetch replaces the
earlier value) and written as that batch's version of those soundings.  Only
the log's partitions of the batch's own init dates are read.  Readers take,
per sounding, the version of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sondekit.constants import FORECAST_KEY
from sondekit.plans import forecast
from sondekit.streaming.tables import FILES_PER_BATCH, run_folder, stream_path

SAMPLE_SCHEMA = ("sample_id long, run_id long, site_id string, model string, init_time timestamp, "
                 "valid_time timestamp, variable string, pressure_hpa int, lat double, lon double, value double, "
                 "fetched_at timestamp")

STREAM_SUMMARY_COLUMNS = (*FORECAST_KEY, "mixing_height_m", "transport_wind_ms", "ventilation_index", "inv_base_m",
                          "inv_top_m", "mixdown_class")


def batch_log(spark: SparkSession, batch_id: int, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """The samples that a batch logged, and all logged samples of the same init dates up to that batch."""
    log = (spark.read.schema(f"{SAMPLE_SCHEMA}, init_date date, batch_id long").parquet(f"{table_dir}/samples")
           .where(F.col("batch_id") <= batch_id))
    own = log.where(F.col("batch_id") == batch_id)
    # At most one value a calendar day; as literals they select the log's partitions.
    dates = [r["init_date"] for r in own.select("init_date").distinct().collect()]
    known = [d for d in dates if d is not None]
    same_dates = F.col("init_date").isin(known)
    return own, log.where(same_dates | F.col("init_date").isNull() if None in dates else same_dates)


def apply_sample_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Log the batch's samples, then write fresh diagnostics of every sounding it touched."""
    number = F.lit(batch_id).cast("long")
    (batch.withColumn("init_date", F.to_date("init_time")).withColumn("batch_id", number)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("init_date", "batch_id").parquet(f"{table_dir}/samples"))
    own, log = batch_log(batch.sparkSession, batch_id, table_dir)
    touched = own.select(*FORECAST_KEY).distinct()
    affected = log.drop("init_date", "batch_id").join(touched, list(FORECAST_KEY), "left_semi")
    diag = (forecast.summary(forecast.forecast_profiles(affected)).select(*STREAM_SUMMARY_COLUMNS)
            .withColumn("removed", F.lit(False)))
    # Soundings whose samples all fail quality control have no diagnostics; they are recorded as removed.
    versions = (touched.join(diag, list(FORECAST_KEY), "left")
                .withColumn("removed", F.coalesce("removed", F.lit(True))).withColumn("batch_id", number))
    (versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{table_dir}/summary"))


def start_summary_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the stream over a folder where Parquet files of model samples arrive."""
    stream = (spark.readStream.schema(SAMPLE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: apply_sample_batch(df, bid, table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per sounding, the diagnostics written by the newest batch that touched it."""
    versions = spark.read.parquet(f"{table_dir}/summary")
    cols = [c for c in STREAM_SUMMARY_COLUMNS if c not in FORECAST_KEY]
    newest = (versions.groupBy(*FORECAST_KEY)
              .agg(F.max_by(F.struct(*cols, "removed"), F.col("batch_id")).alias("_v")))
    return newest.where(~F.col("_v.removed")).select(*FORECAST_KEY, *[F.col(f"_v.{c}").alias(c) for c in cols])


def run_summary_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process every sample batch that has landed so far, then return the current diagnostics."""
    start_summary_stream(spark, source_dir, table_dir, checkpoint_dir, files_per_batch).awaitTermination()
    return current_summary(spark, table_dir)


def run_streaming_sounding_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``model_samples`` table read as a stream, as the diagnostics it leaves."""
    run = run_folder(spark, "sounding-summary")
    return run_summary_stream(spark, stream_path(base_dir, "model_samples"), f"{run}/table", f"{run}/checkpoint")
