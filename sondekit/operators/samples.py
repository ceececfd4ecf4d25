"""Point samples of gridded forecasts: latest fetch, level assembly, quality control.

A *sounding* of model samples is keyed by (run_id, site_id, model, init_time,
valid_time).  Each variable at each level may be fetched several times; the
latest fetch counts (ties: lowest sample_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import FORECAST_KEY, RUN_KEY
from sondekit.functions.numeric import is_finite, latest_first_order, sample_value

# Sample variables folded into one row per sounding level; GZ is the terrain sample.
WIDE_VARIABLES = {"tt": "TT", "depr": "DEPR", "wspd": "WSPD", "wdir": "WDIR", "gz": "GZ"}

# Reject reasons of level quality control, in the order they are tested.
REJECT_REASONS = ("bad_temp", "bad_dewpoint", "supersaturated", "bad_wind")


def latest_samples_wide(samples: DataFrame, keys=FORECAST_KEY, run_key=RUN_KEY) -> DataFrame:
    """One row per sounding and pressure (NULL pressure holds terrain), one column per variable.

    ``max_by`` with an ordering that is NULL for other variables picks the
    latest fetch of each variable in a single hash aggregate.  Samples land in
    no order, so a part of a file rarely holds two of one level: they are
    brought together by forecast run first, and a task aggregates whole
    levels, not one wide entry per sample read.  ``keys`` must include the run
    key; windows over a run or a sounding need no further shuffle.  Where a part
    of the run key names the run by itself, ``run_key`` can be that part, and
    windows over it need no further shuffle either.
    """
    order = latest_first_order("fetched_at", "sample_id")
    value = sample_value("value")
    aggs = [F.max_by(F.when(F.col("variable") == code, value), F.when(F.col("variable") == code, order)).alias(name)
            for name, code in WIDE_VARIABLES.items()]
    return samples.repartition(*run_key).groupBy(*keys, "pressure_hpa").agg(*aggs)


def assemble_levels(samples: DataFrame, keys=FORECAST_KEY) -> DataFrame:
    """Temperature, depression and wind samples lined up per sounding level (no quality check)."""
    return (latest_samples_wide(samples.where(F.col("pressure_hpa").isNotNull()), keys)
            .select(*keys, "pressure_hpa", "tt", "depr", "wspd", "wdir"))


def reject_reason(tt="tt", dewpoint="dewpoint_c", wspd="wspd", wdir="wdir"):
    """First physical sanity rule a level breaks, else NULL."""
    t, td = F.col(tt), F.col(dewpoint)
    return (F.when(~is_finite(t), F.lit("bad_temp"))
            .when(~is_finite(td), F.lit("bad_dewpoint"))
            .when(td > t + F.lit(0.1), F.lit("supersaturated"))
            .when(~is_finite(wspd) | ~is_finite(wdir), F.lit("bad_wind")))


def quality_control(levels: DataFrame) -> DataFrame:
    """Adds dewpoint_c = tt - depr and the first reject reason (NULL when the level is kept)."""
    return (levels.withColumn("dewpoint_c", F.col("tt") - F.col("depr"))
            .withColumn("reject_reason", reject_reason()))


def attach_surface_elevation(samples: DataFrame, keys=FORECAST_KEY) -> DataFrame:
    """Assembled levels with the sounding's terrain sample repeated on every level.

    Terrain and level samples come out of the same aggregate; a window over
    the sounding spreads the terrain value, so no join is needed.
    """
    wide = latest_samples_wide(samples, keys)
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_first("pressure_hpa"))
    terrain = F.max(F.when(F.col("pressure_hpa").isNull(), F.col("gz")))
    return (wide.withColumn("surface_elev_m", terrain.over(
                w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .where(F.col("pressure_hpa").isNotNull())
            .select(*keys, "pressure_hpa", "surface_elev_m"))
