"""Decoded forecast grids and raster tiles: missing-value rules and sampling at points.

Points never pair with every cell.  A station finds its cubes through an
equi-join on 1-degree bins of their extents, snaps to the nearest value of
each of a cube's sorted axes by binary search, and only then joins the cells
on the exact grid point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import NEAREST_SAMPLING_LEVELS
from sondekit.functions.numeric import cube_value, latest_first_order, raster_value, sample_value
from sondekit.sources.stations import first_station_by, station_catalog
from sondekit.sources.tables import read_table

CANVAS_SIZE = 50

# Bin size (degrees) used to find the cubes that may cover a point.
COVER_BIN_DEG = 1.0

# An axis has fewer than 2 ** (AXIS_BITS + 1) values.
AXIS_BITS = 19


def nodata_masking(cells: DataFrame) -> DataFrame:
    """Both missing-value rules side by side: exactly -1000 survives only the raster rule."""
    return cells.select("cube_id", "variable", "pressure_hpa", "lat", "lon",
                        raster_value("value").alias("raster_value"), cube_value("value").alias("cube_value"))


def raster_point_sampling(tiles: DataFrame, size: int = CANVAS_SIZE) -> DataFrame:
    """The pixel under each tile's centre point, clamped to the array, with the raster nodata rule.

    Row 0 is the southern edge; indices round half to even on the nominal canvas.
    """
    b = F.col("bbox")
    lat = (b["south"] + b["north"]) / 2.0
    lon = (b["west"] + b["east"]) / 2.0
    col_nominal = F.rint((lon - b["west"]) / (b["east"] - b["west"]) * size)
    row_nominal = F.rint((lat - b["south"]) / (b["north"] - b["south"]) * size)
    clamp = lambda x, n: F.least(F.greatest(x, F.lit(0)), n - 1)
    staged = tiles.select("tile_id", "layer", "valid_time", "pixels",
                          clamp(row_nominal.cast("int"), F.size("pixels")).alias("row_idx"),
                          col_nominal.cast("int").alias("_col"))
    row = F.get(F.col("pixels"), F.col("row_idx"))
    staged = staged.withColumn("col_idx", clamp(F.col("_col"), F.size(row)))
    value = F.get(F.get(F.col("pixels"), F.col("row_idx")), F.col("col_idx"))
    return staged.select("tile_id", "layer", "valid_time", "row_idx", "col_idx", raster_value(value).alias("value"))


def _bins(low: Column, high: Column) -> Column:
    """The 1-degree bins a closed interval touches."""
    return F.sequence(F.floor(low / COVER_BIN_DEG).cast("long"), F.floor(high / COVER_BIN_DEG).cast("long"))


def cube_axes(cells: DataFrame) -> DataFrame:
    """One row per cube: its model, times and variable, its sorted ``lats`` and ``lons``, and their ``extent``.

    Equal values collapse before the shuffle, so an axis is as long as the grid is wide, whatever its cells."""
    corner = F.struct(F.array_min("lats").alias("south"), F.array_max("lats").alias("north"),
                      F.array_min("lons").alias("west"), F.array_max("lons").alias("east"))
    return (cells.groupBy("cube_id")
            .agg(*(F.first(c).alias(c) for c in ("model", "init_time", "valid_time", "variable")),
                 F.sort_array(F.collect_set("lat")).alias("lats"), F.sort_array(F.collect_set("lon")).alias("lons"))
            .withColumn("extent", corner))


def covering_cubes(points: DataFrame, cubes: DataFrame, keys: list[str]) -> DataFrame:
    """Each point with every cube whose latitude and longitude ranges contain it (edges included).

    A model's cubes share few extents.  A point meets those through the 1-degree bins they touch, and then
    the cubes of the extents it lies in."""
    e = F.col("extent")
    extents = (cubes.select("extent").distinct()
               .withColumn("_blat", F.explode(_bins(e["south"], e["north"]))).withColumn("_blon", F.explode(_bins(e["west"], e["east"]))))
    placed = points.select(*keys, "lat", "lon", *(F.floor(F.col(c) / COVER_BIN_DEG).cast("long").alias(f"_b{c}") for c in ("lat", "lon")))
    inside = F.col("lat").between(e["south"], e["north"]) & F.col("lon").between(e["west"], e["east"])
    return (placed.join(extents, ["_blat", "_blon"]).where(inside).select(*keys, "lat", "lon", "extent")
            .join(cubes, "extent").drop("extent"))


def nearest_on_axis(axis: Column, x: Column) -> Column:
    """The value of a sorted array nearest ``x``, by binary search; a tie goes to the larger value."""
    strides = F.array(*(F.lit(1 << k) for k in range(AXIS_BITS, -1, -1)))
    # How many values are at or below x: strides are added as long as the value there is.
    below = F.aggregate(strides, F.lit(0), lambda n, stride: F.when(
        F.coalesce(F.get(axis, n + stride - 1) <= x, F.lit(False)), n + stride).otherwise(n))
    low, high = F.get(axis, below - 1), F.get(axis, below)
    return F.when(low.isNull() | (high - x <= x - low), high).otherwise(low)


def sample_grid_nearest(points: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Values of every covering cube at the grid point nearest each point, one row per level."""
    snapped = covering_cubes(points, cube_axes(cells), keys).select(
        *keys, "cube_id", "model", "init_time", "valid_time", "variable",
        *(nearest_on_axis(F.col(f"{c}s"), F.col(c)).alias(f"grid_{c}") for c in ("lat", "lon")))
    grid = cells.select("cube_id", F.col("lat").alias("grid_lat"), F.col("lon").alias("grid_lon"), "pressure_hpa",
                        "value")
    return (snapped.join(grid, ["cube_id", "grid_lat", "grid_lon"])
            .dropDuplicates([*keys, "cube_id", "pressure_hpa"])
            .withColumn("value", cube_value("value")))


def grid_station_sampling(cells: DataFrame, stations: DataFrame) -> DataFrame:
    """Profile values at each station from every cube that covers it."""
    pts = station_catalog(stations).select("line_no", "lat", "lon")
    return (sample_grid_nearest(pts, cells, ["line_no"])
            .select("line_no", "cube_id", "model", "valid_time", "variable", "pressure_hpa", "grid_lat", "grid_lon",
                    "value"))


def level_nearest_sampling(cells: DataFrame, levels=NEAREST_SAMPLING_LEVELS) -> DataFrame:
    """For each cube cell and requested level, the value of the nearest available level (ties: larger).

    A cell's distinct levels are gathered in one aggregate (a cube has a
    fixed, small vertical axis; copies collapse before the shuffle) and every
    requested level picks from that array.  The missing-value rule
    runs afterwards, so a bad nearest value leaves a gap.
    """
    per_cell = (cells.groupBy("cube_id", "lat", "lon")
                .agg(F.collect_set(F.struct("pressure_hpa", "value")).alias("_levels")))
    req = F.explode(F.array(*[F.lit(int(p)) for p in levels])).alias("requested_hpa")
    staged = per_cell.select("cube_id", "lat", "lon", "_levels", req)
    ranked = F.transform(F.col("_levels"), lambda l: F.struct(
        F.abs(l["pressure_hpa"] - F.col("requested_hpa")).alias("d"), (-l["pressure_hpa"]).alias("neg_p"),
        l["pressure_hpa"].alias("p"), l["value"].alias("v")))
    best = F.get(F.array_sort(ranked), 0)
    return staged.select("cube_id", "lat", "lon", "requested_hpa", best["p"].alias("source_hpa"),
                         cube_value(best["v"]).alias("value"))


def sampled_stations(stations: DataFrame) -> DataFrame:
    """The first station of each code, which is the site id of station samples."""
    return first_station_by(station_catalog(stations), "code_upper", "site_id").select("site_id", "lat", "lon")


def column_samples(cells: DataFrame, stations: DataFrame) -> DataFrame:
    """Whole-column samples at stations, keyed like point samples (site, model, init, valid, variable, level).

    Of several stations with one code, the first in the list is sampled.
    """
    return (sample_grid_nearest(sampled_stations(stations), cells, ["site_id"])
            .select("site_id", "model", "init_time", "valid_time", "variable",
                    F.col("pressure_hpa").cast("int").alias("pressure_hpa"), "value"))


def level_samples(samples: DataFrame) -> DataFrame:
    """Latest point sample per site, model, init, valid time, variable and level (terrain excluded)."""
    order = latest_first_order("fetched_at", "sample_id")
    return (samples.where(F.col("pressure_hpa").isNotNull())
            .groupBy("site_id", "model", "init_time", "valid_time", "variable", "pressure_hpa")
            .agg(F.max_by(sample_value("value"), order).alias("value")))


def prefer_source(primary: DataFrame, fallback: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``primary`` for soundings it has, else rows of ``fallback``; never a mix.

    Both are stacked and each sounding says which source it has, so neither is computed twice."""
    both = (primary.withColumn("source", F.lit("column")).unionByName(fallback.withColumn("source", F.lit("level"))))
    from_column = F.col("source") == "column"
    return (both.withColumn("_has", F.max(from_column).over(Window.partitionBy(*keys)))
            .where(from_column == F.col("_has")).drop("_has"))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def run_nodata_masking(spark, base_dir):
    return nodata_masking(read_table(spark, base_dir, "grid_cells"))


def run_raster_point_sampling(spark, base_dir):
    return raster_point_sampling(read_table(spark, base_dir, "tiles"))


def run_grid_station_sampling(spark, base_dir):
    return grid_station_sampling(read_table(spark, base_dir, "grid_cells"), read_table(spark, base_dir, "stations"))


def run_level_nearest_sampling(spark, base_dir):
    return level_nearest_sampling(read_table(spark, base_dir, "grid_cells"))


def run_prefer_source(spark, base_dir):
    cells, stations, samples = (read_table(spark, base_dir, n) for n in ("grid_cells", "stations", "model_samples"))
    return prefer_source(column_samples(cells, stations), level_samples(samples),
                         ["site_id", "model", "init_time", "valid_time"])
