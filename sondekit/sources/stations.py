"""Station dimension: one row per line of the station list, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondekit.functions.numeric import half_even_long

# File lines that one task numbers.
LINES_PER_RANGE = 10_000

STATION_COLUMNS = ("station_ord", "line_no", "lat", "lon", "elev_m", "rdps_elev_m", "name", "country", "prov",
                   "upperair", "iata_code", "code_upper", "wmo_id", "cell_lat", "cell_lon")


def in_file_order(stations: DataFrame) -> DataFrame:
    """Adds ``station_ord``, the place of each station in the file, from 1.

    Lines are numbered within ranges of the file, and a range starts after all the stations before it.
    """
    ranged = stations.withColumn("_range", F.floor(F.col("line_no") / LINES_PER_RANGE))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.count("*").alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("line_no"))
    return (ranged.withColumn("_place", place).join(starts, "_range")
            .withColumn("station_ord", F.col("_before") + F.col("_place")).select(*stations.columns, "station_ord"))


def station_catalog(stations: DataFrame) -> DataFrame:
    """Typed stations with file order, upper-cased code and 0.1 degree cell."""
    return in_file_order(stations).select(
        F.col("station_ord").cast("long").alias("station_ord"),
        F.col("line_no").cast("long").alias("line_no"), "lat", "lon",
        F.col("elev_m").cast("int").alias("elev_m"), F.col("rdps_elev_m").cast("int").alias("rdps_elev_m"),
        "name", "country", "prov",
        F.coalesce(F.lower(F.trim("upperair_obs")) == "y", F.lit(False)).alias("upperair"),
        "iata_code", F.upper(F.trim("iata_code")).alias("code_upper"),
        F.col("wmo_id").cast("int").alias("wmo_id"),
        half_even_long(F.col("lat") * 10).alias("cell_lat"), half_even_long(F.col("lon") * 10).alias("cell_lon"))


def first_station_by(catalog: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The first station (smallest line_no) for each value of key; NULL keys dropped."""
    best = F.min_by(F.struct(*catalog.columns), F.col("line_no"))
    keyed = catalog.where(F.col(key).isNotNull()).withColumn("_key", F.col(key))
    return keyed.groupBy("_key").agg(best.alias("_s")).select(F.col("_key").alias(alias or key), "_s.*")
