"""Planned point forecasts: soundings from landed grid columns or from the answers to point-value requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import FORECAST_KEY, LEVEL_VARIABLES, STANDARD_LEVELS
from sondekit.functions.numeric import cube_value
from sondekit.operators.samples import latest_samples_wide, quality_control
from sondekit.plans.catalog import point_values
from sondekit.plans.forecast import forecast_profiles, profiles_of
from sondekit.sources.tables import read_table


def oldest_fresh() -> Column:
    """A response that landed up to an hour before a forecast was planned is fresh enough for it."""
    return F.col("planned_at") - F.expr("INTERVAL 1 HOUR")


def values_with_neighbours(responses: DataFrame) -> DataFrame:
    """The value of every successful response, and when the responses before and after it landed for the same key."""
    series = Window.partitionBy("request_key").orderBy("fetched_at")
    return (point_values(responses.where((F.col("status") == 200) & F.col("fetched_at").isNotNull()))
            .select("request_key", "fetched_at", "value", F.lag("fetched_at").over(series).alias("_before"),
                    F.lead("fetched_at").over(series).alias("_after")))


def answered_samples(planned: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One sample per answered request of each planned forecast, like a landed model sample without its place.

    Of the successful responses to a request, the newest that was fresh at planning time counts, else
    the first one after it.  One response may serve several forecasts.  The responses next to it tell whether
    it is the one, so a request meets no others.  ``fetched_at`` ranks the answers to requests for one sample:
    a response later than planning stands as far before the fresh ones as it came after planning.
    """
    landed, at = F.col("fetched_at"), F.col("planned_at")
    newest = F.col("_after").isNull() | (F.col("_after") > at)
    first = (landed <= at) | F.col("_before").isNull() | (F.col("_before") < oldest_fresh())
    level = F.when(F.col("variable") != "GZ", F.col("pressure_hpa"))
    return (requests.where((F.col("variable") == "GZ") == (F.col("pressure_hpa") == 0))
            .join(planned.select("forecast_id", "planned_at"), "forecast_id")
            .join(values_with_neighbours(responses), "request_key").where((landed >= oldest_fresh()) & newest & first)
            .select(F.col("forecast_id").alias("run_id"), at.alias("init_time"), "valid_time", "variable",
                    level.alias("pressure_hpa"), "value", F.lit(0).cast("long").alias("sample_id"),
                    F.when(landed > at, oldest_fresh() - (landed - at)).otherwise(landed).alias("fetched_at")))


def with_place(levels: DataFrame, planned: DataFrame) -> DataFrame:
    """Adds the site and model of the planned forecast that each row belongs to."""
    runs = planned.select(F.col("forecast_id").alias("run_id"), F.col("planned_at").alias("init_time"), "site_id", "model")
    return levels.join(runs, ["run_id", "init_time"])


def response_soundings(planned: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Quality-checked forecast soundings of every planned forecast, from its landed responses."""
    profiles = forecast_profiles(with_place(answered_samples(planned, requests, responses), planned))
    return profiles.select(
        F.col("run_id").alias("forecast_id"), "site_id", "model", "valid_time", "forecast_hour", "pressure_hpa", "temp_c",
        "dewpoint_c", "wind_speed_ms", "wind_dir_deg", "surface_elev_m", "height_m")


def _nearest(values: Column, wanted: Column) -> Column:
    """The value of an array closest to the wanted one; a tie goes to the larger."""
    return F.array_min(F.transform(values, lambda v: F.struct(F.abs(v - wanted).alias("away"), (-v).alias("minus"))))["minus"] * -1


def column_samples(planned: DataFrame, cells: DataFrame, levels: tuple[int, ...] = STANDARD_LEVELS) -> DataFrame:
    """One sample per variable and wanted level from the landed grid columns, like a landed model sample without its place.

    On each axis of a cube the value nearest the forecast's point, or the wanted level, is taken, ties going to
    the larger.  Only the cell where the three meet counts, whatever it holds: there may be none, or one without
    a usable value.  The axes come from windows over the cube, which the cells' own shuffle serves.
    """
    cube = Window.partitionBy("forecast_id", "valid_time", "variable")
    nearest = lambda axis, point: F.min(F.struct(F.abs(F.col(axis) - F.col(point)), -F.col(axis), F.col(axis).alias("at"))).over(cube)["at"]
    point = planned.select("forecast_id", "planned_at", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    met = (cells.where(F.col("variable").isin(*LEVEL_VARIABLES)).join(point, "forecast_id")
           .withColumn("_at_lat", nearest("lat", "_lat")).withColumn("_at_lon", nearest("lon", "_lon"))
           .withColumn("_axis", F.collect_set("pressure_hpa").over(cube))
           .where((F.col("lat") == F.col("_at_lat")) & (F.col("lon") == F.col("_at_lon"))))
    served = F.filter(F.array(*map(F.lit, levels)),
                      lambda level: _nearest(F.col("_axis"), level.cast("double")) == F.col("pressure_hpa"))
    return met.select(
        F.col("forecast_id").alias("run_id"), F.col("planned_at").alias("init_time"), "valid_time", "variable",
        F.explode(served).alias("pressure_hpa"), cube_value("value").alias("value"), F.lit(0).cast("long").alias("sample_id"),
        F.col("planned_at").alias("fetched_at"))


def best_soundings(planned: DataFrame, requests: DataFrame, responses: DataFrame, cells: DataFrame) -> DataFrame:
    """Levels of every planned forecast, keyed like forecast soundings, with their ``source``.

    A sounding comes from its grid column if any level of that passes the check, else from responses, never
    from both.  The terrain height is always the response's.  A forecast's levels are together in one task; they
    get their site and model there, so these don't travel with each sample.
    """
    samples = (answered_samples(planned, requests, responses).withColumn("source", F.lit("response"))
               .unionByName(column_samples(planned, cells).withColumn("source", F.lit("column"))))
    wide = latest_samples_wide(samples, ("run_id", "init_time", "valid_time", "source"), run_key=("run_id",))
    checked = quality_control(with_place(wide, planned))
    usable = F.col("pressure_hpa").isNotNull() & F.col("reject_reason").isNull() & (F.col("source") == "column")
    has_column = F.max(usable).over(Window.partitionBy(*FORECAST_KEY))
    chosen = (checked.withColumn("_column", has_column)
              .where(F.col("pressure_hpa").isNull() | ((F.col("source") == "column") == F.col("_column"))))
    return profiles_of(chosen, ("source",))


def point_forecasts(planned: DataFrame, requests: DataFrame, responses: DataFrame, cells: DataFrame) -> DataFrame:
    """The best forecast sounding for every planned point, model and valid time, one row per level."""
    return best_soundings(planned, requests, responses, cells).select(
        F.col("run_id").alias("forecast_id"), "site_id", "model", "valid_time", "source", "forecast_hour", "pressure_hpa",
        "temp_c", "dewpoint_c", "wind_speed_ms", "wind_dir_deg", "surface_elev_m", "height_m")


def pending_value_requests(planned: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Point values still to fetch, with the number of requests that wait for each and the failed tries so far.

    A request is open without a successful response that is fresh enough, whatever the response's text holds.
    """
    served = responses.where(F.col("status") == 200).groupBy("request_key").agg(F.max("fetched_at").alias("_served"))
    place = ["request_key", "layer", "valid_time", "lat", "lon"]
    waiting = (requests.join(planned, "forecast_id").join(served, "request_key", "left")
               .where(F.col("_served").isNull() | (F.col("_served") < oldest_fresh()))
               .groupBy(*place).agg(F.count("*").alias("waiting"), F.min("planned_at").alias("first_planned_at")))
    failed = (responses.where(F.col("status") != 200)
              .select(F.col("request_key").alias("_key"), F.col("fetched_at").alias("_tried"), F.col("status").alias("_status")))
    tries = (F.col("request_key") == F.col("_key")) & (F.col("_tried") >= F.col("first_planned_at"))
    return (waiting.join(failed, tries, "left").groupBy(*place, "waiting", "first_planned_at")
            .agg(F.count("_tried").alias("failed_tries"), F.max_by("_status", "_tried").alias("last_status")))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def _tables(spark, base_dir) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in ("planned_forecasts", "value_requests", "value_responses")]


def run_response_soundings(spark, base_dir):
    return response_soundings(*_tables(spark, base_dir))


def run_pending_value_requests(spark, base_dir):
    return pending_value_requests(*_tables(spark, base_dir))


def run_point_forecasts(spark, base_dir):
    return point_forecasts(*_tables(spark, base_dir), read_table(spark, base_dir, "column_cells"))
