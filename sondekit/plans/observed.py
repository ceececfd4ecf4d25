"""Soundings from landed files: observed CSVs, station forecasts and user uploads.

Each file is one sounding (a station forecast holds one per lead hour), so
every per-sounding window and aggregate is partitioned by the file path:
a chain of them plans as one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondekit.constants import MS_KMH
from sondekit.functions import thermo
from sondekit.operators.diagnostics import boundary_layer_summary
from sondekit.operators.vertical import derive_heights
from sondekit.sources import files
from sondekit.sources.stations import first_station_by, station_catalog
from sondekit.sources.tables import read_table

OBSERVED_KEY = ["file_path"]
STATION_FORECAST_KEY = ["file_path", "forecast_hour"]

DIAGNOSTICS = ("inv_base_m", "inv_top_m", "inv_strength_c", "warming_c", "mixing_height_m", "transport_wind_ms",
               "transport_wind_kmh", "ventilation_index", "crossover_50_c", "crossover_30_c", "wind_850_ms",
               "mixdown_class", "inversion_text")


def observed_heights(levels: DataFrame) -> DataFrame:
    """Supplied heights when the whole file has them, else hypsometric heights from the lowest level."""
    return (derive_heights(levels, OBSERVED_KEY, tie=["level_ord"], supplied="height_m", out="height_out_m")
            .select("file_path", "level_ord", "pressure_hpa", "height_out_m", "height_ref"))


def dewpoint_check(levels: DataFrame) -> DataFrame:
    """Dew point recomputed from temperature and humidity, and its difference from the reported one."""
    td_rh = thermo.dewpoint_from_rh(F.col("temp_c"), F.col("rh_pct"))
    return levels.select("file_path", "level_ord", "dewpoint_c", td_rh.alias("dewpoint_rh_c"),
                         (F.col("dewpoint_c") - td_rh).alias("diff_c"))


def _summary_of(levels: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Diagnostics of soundings with supplied (possibly incomplete) heights.

    Levels need wind speed.  Complete supplied heights are taken relative to
    the first level so the 2 km inversion limit is above the lowest level.
    """
    usable = levels.where(F.col("wind_speed_ms").isNotNull())
    tie = ["level_ord"] if "level_ord" in levels.columns else []
    heighted = (derive_heights(usable, keys, tie=tie, supplied="height_m", out="height_out_m", relative=True)
                .drop("height_m").withColumnRenamed("height_out_m", "height_m"))
    return boundary_layer_summary(heighted, keys, tie=tie, carry=carry)


def observed_summary(levels: DataFrame) -> DataFrame:
    """Boundary-layer diagnostics per observed file."""
    return _summary_of(levels, OBSERVED_KEY, ["wmo_id", "valid_time"]).select(
        "file_path", "wmo_id", "valid_time", *DIAGNOSTICS)


def station_forecast_summary(levels: DataFrame) -> DataFrame:
    """Boundary-layer diagnostics per station-forecast file and lead hour."""
    with_ms = levels.withColumn("wind_speed_ms", F.col("wind_speed_kmh") / F.lit(MS_KMH))
    return _summary_of(with_ms, STATION_FORECAST_KEY, ["station_code", "valid_time"]).select(
        "file_path", "forecast_hour", "station_code", "valid_time", "inv_base_m", "inv_top_m", "inv_strength_c",
        "warming_c", "mixing_height_m", "transport_wind_ms", "ventilation_index", "crossover_50_c", "crossover_30_c",
        "mixdown_class")


def product_catalog(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Index row per observed sounding: its station, title and product names.

    The station is the first in the list with the file's WMO id.  Without one, or without a code, the WMO id
    stands for the site.
    """
    station = first_station_by(station_catalog(stations), "wmo_id", "_wmo").select(
        "_wmo", "iata_code", F.col("name").alias("station_name"), "lat", "lon", "elev_m")
    site = F.coalesce(F.when(F.length(F.trim("iata_code")) > 0, F.col("iata_code")), F.col("wmo_id").cast("string"))
    date, hour = F.date_format("valid_time", "yyyyMMdd"), F.date_format("valid_time", "HH")
    files_ = levels.groupBy("file_path").agg(F.first("wmo_id").alias("wmo_id"), F.first("valid_time").alias("valid_time"))
    return (files_.join(station, F.col("wmo_id") == F.col("_wmo"), "left").withColumn("site", site)
            .select("file_path", "wmo_id", "valid_time", "site", "station_name", "lat", "lon", "elev_m",
                    F.format_string("Observed Skew-T for %s valid %s %sUTC", F.coalesce("station_name", "site"), date, hour).alias("title"),
                    F.format_string("%s_obs_%s_%sUTC_skewT", "site", date, hour).alias("product_name"))
            .withColumn("zoom_product_name", F.concat("product_name", F.lit("_loweratmos"))))


def write_observed_levels(levels: DataFrame, path: str) -> None:
    """Levels table partitioned by observation date; only the dates written are replaced."""
    (levels.withColumn("obs_date", F.to_date("valid_time"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("obs_date").parquet(path))


def write_forecast_levels(levels: DataFrame, path: str) -> None:
    """Station-forecast levels partitioned by init date."""
    (levels.withColumn("init_date", F.to_date("init_time"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("init_date").parquet(path))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def run_observed_sounding_ingest(spark, base_dir):
    return files.observed_levels(read_table(spark, base_dir, "obs_files"))


def run_derive_heights(spark, base_dir):
    return observed_heights(files.observed_levels(read_table(spark, base_dir, "obs_files")))


def run_dewpoint_from_humidity(spark, base_dir):
    return dewpoint_check(files.observed_levels(read_table(spark, base_dir, "obs_files")))


def run_observed_boundary_layer_summary(spark, base_dir):
    return observed_summary(files.observed_levels(read_table(spark, base_dir, "obs_files")))


def run_station_forecast_ingest(spark, base_dir):
    return files.forecast_levels(read_table(spark, base_dir, "fx_files"))


def run_station_forecast_summary(spark, base_dir):
    return station_forecast_summary(files.forecast_levels(read_table(spark, base_dir, "fx_files")))


def run_user_profile_ingest(spark, base_dir):
    return files.user_profiles(read_table(spark, base_dir, "user_files"))


def run_observed_drop_counts(spark, base_dir):
    return files.observed_drop_counts(read_table(spark, base_dir, "obs_files"))


def run_station_forecast_duplicates(spark, base_dir):
    return files.forecast_duplicate_cells(read_table(spark, base_dir, "fx_files"))


def run_rejected_user_files(spark, base_dir):
    return files.rejected_user_files(read_table(spark, base_dir, "user_files"))


def run_observed_product_catalog(spark, base_dir):
    return product_catalog(files.observed_levels(read_table(spark, base_dir, "obs_files")), read_table(spark, base_dir, "stations"))
