"""Sinks for soundings and diagnostics, and a reader for files landed in a folder.

``write_soundings`` replaces the one-image-per-sounding output of a chart
tool with a partitioned table: Parquet for downstream jobs, or CSV with the
upload header names so the files can be read back as user profiles.
``read_landed_folder`` turns files on shared storage into the
(file_path, landed_at, content) shape every file parser here reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.constants import MS_KMH

# Upload header names of the CSV sink, in order, and the profile column each is written from.
CSV_COLUMNS = (
    ("pressure_hPa", "pressure_hpa"),
    ("temperature_C", "temp_c"),
    ("dew point temperature_C", "dewpoint_c"),
    ("wind direction_degree", "wind_dir_deg"),
    ("wind speed_kmh", "wind_speed_kmh"),
    ("geopotential height_dm", "height_m"),
    ("model_surface_elev_dm", "surface_elev_m"),
    ("forecast_hour", "forecast_hour"),
)


HEIGHT_UNITS = {"m": 1.0, "dam": 10.0}


def export_profiles(levels: DataFrame, keys: tuple[str, ...] = (), height_unit: str = "m") -> DataFrame:
    """Levels under the column names of exchanged profile files, after their ``keys``.

    Heights are in metres, as the upload reader takes them, or in decametres (``dam``), as the column names
    say.  Levels without pressure, temperature or dew point are left out.
    """
    kmh = F.col("wind_speed_kmh") if "wind_speed_kmh" in levels.columns else F.col("wind_speed_ms") * F.lit(MS_KMH)
    scaled = {"wind_speed_kmh": kmh, **{c: F.col(c) / F.lit(HEIGHT_UNITS[height_unit]) for c in ("height_m", "surface_elev_m")}}
    return (levels.dropna(subset=["pressure_hpa", "temp_c", "dewpoint_c"])
            .select(*keys, *(scaled.get(source, F.col(source)).alias(name) for name, source in CSV_COLUMNS)))


def write_soundings(levels: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: tuple[str, ...] = ("model", "init_date")) -> None:
    """Write sounding levels partitioned by model and init date; only the partitions written are replaced.

    ``fmt="csv"`` writes a header with the upload column names and the model's
    surface elevation (all heights in metres, wind in km/h), readable again by
    the user-profile reader.
    """
    out = levels.withColumn("init_date", F.date_format("init_time", "yyyyMMdd"))
    if fmt == "csv":
        out = export_profiles(out, partition_by)
    # Rebalancing keeps few files a partition, yet splits a partition too large for one task.
    writer = (out.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a result table as Parquet, replacing only the partitions present in ``df``.

    Without partition columns the whole table is replaced.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_landed_folder(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Files under ``path`` as (file_path, landed_at, content); one row per file, read whole.

    ``landed_at`` is the file's modification time.  With ``relative_to``,
    paths are given relative to that prefix (for example ``uw/2024-01-02/12/71119.csv``).
    """
    raw = (spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("content")))
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        raw = raw.withColumn("file_path", F.regexp_replace("file_path", "^(file:(//)?)?" + _escape(prefix), ""))
    return raw


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
