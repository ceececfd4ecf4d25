"""Planned forecasts laid over one another: models side by side, and each sounding over the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import MODELS
from sondekit.functions.wind import wind_u, wind_v
from sondekit.plans.responses import best_soundings, point_forecasts
from sondekit.sources.tables import read_table

OVERLAID = ("temp_c", "dewpoint_c", "wind_speed_ms", "wind_dir_deg")


def model_overlay(planned: DataFrame, requests: DataFrame, responses: DataFrame, cells: DataFrame) -> DataFrame:
    """The models' levels for one place and valid time side by side, where two or more models have the level.

    Of a model's forecasts for the place, the newest that has levels at the valid time counts.
    """
    place = ["site_id", "lat", "lon", "valid_time"]
    levels = (best_soundings(planned, requests, responses, cells).withColumnRenamed("run_id", "forecast_id")
              .join(planned.select("forecast_id", "lat", "lon"), "forecast_id")
              .repartition(*place))
    newest = F.max(F.struct("init_time", "forecast_id")).over(Window.partitionBy(*place, "model"))["forecast_id"]
    of = lambda column, model: F.max(F.when(F.col("model") == model, F.col(column)))
    sides = [of(column, model).alias(f"{model.lower()}_{column}") for column in OVERLAID for model in MODELS]
    return (levels.withColumn("_newest", newest).where(F.col("forecast_id") == F.col("_newest"))
            .groupBy(*place, "pressure_hpa")
            .agg(F.count("*").cast("int").alias("models"), *sides, (F.max("temp_c") - F.min("temp_c")).alias("temp_spread_c"))
            .where(F.col("models") >= 2))


def time_overlay(levels: DataFrame) -> DataFrame:
    """Each planned forecast's sounding over its last earlier one, with the change of every shared level per hour.

    The earlier sounding is found first: a level that it lacks is not looked up in older ones.
    """
    moment = F.unix_micros("valid_time")
    earlier = Window.partitionBy("forecast_id").orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    same_level = Window.partitionBy("forecast_id", "pressure_hpa").orderBy("valid_time")
    kept = F.struct("valid_time", "temp_c", "dewpoint_c", wind_u("wind_speed_ms", "wind_dir_deg").alias("u"),
                    wind_v("wind_speed_ms", "wind_dir_deg").alias("v"))
    per_hour = lambda change: change / F.col("gap_h")
    return (levels.withColumn("prev_valid_time", F.max("valid_time").over(earlier))
            .withColumn("_now", kept).withColumn("_prev", F.lag("_now").over(same_level))
            .where(F.col("_prev.valid_time") == F.col("prev_valid_time"))
            .withColumn("gap_h", (moment - F.unix_micros("prev_valid_time")) / F.lit(3.6e9))
            .select("forecast_id", "site_id", "model", "valid_time", "prev_valid_time", "gap_h", "pressure_hpa",
                    "temp_c", F.col("_prev.temp_c").alias("prev_temp_c"),
                    "dewpoint_c", F.col("_prev.dewpoint_c").alias("prev_dewpoint_c"),
                    per_hour(F.col("temp_c") - F.col("_prev.temp_c")).alias("temp_change_c_per_h"),
                    per_hour(F.col("dewpoint_c") - F.col("_prev.dewpoint_c")).alias("dewpoint_change_c_per_h"),
                    per_hour(F.hypot(F.col("_now.u") - F.col("_prev.u"), F.col("_now.v") - F.col("_prev.v")))
                    .alias("wind_change_ms_per_h")))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def _tables(spark, base_dir) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in ("planned_forecasts", "value_requests", "value_responses", "column_cells")]


def run_model_overlay(spark, base_dir):
    return model_overlay(*_tables(spark, base_dir))


def run_time_overlay(spark, base_dir):
    return time_overlay(point_forecasts(*_tables(spark, base_dir)))
