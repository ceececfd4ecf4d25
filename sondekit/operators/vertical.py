"""Per-sounding vertical operators: ordering, hypsometric heights, interpolation.

Every window here uses the same partition (the sounding key) and the same
order (pressure descending, then any tie-break columns), so a chain of them
plans as one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sondekit.functions.thermo import layer_thickness, virtual_temperature_c


def sounding_window(keys: Sequence[str], tie: Sequence[str] = ()) -> WindowSpec:
    """Levels of a sounding from the surface (highest pressure) upward."""
    return Window.partitionBy(*keys).orderBy(F.desc("pressure_hpa"), *[F.asc(c) for c in tie])


def whole_sounding(keys: Sequence[str], tie: Sequence[str] = ()) -> WindowSpec:
    return sounding_window(keys, tie).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_hypsometric_height(levels: DataFrame, keys: Sequence[str], tie: Sequence[str] = (),
                            out: str = "height_m", t="temp_c", td="dewpoint_c") -> DataFrame:
    """Height above the lowest level: 0 there, plus the hypsometric thickness of each layer above."""
    w = sounding_window(keys, tie)
    tv = virtual_temperature_c(F.col(t), F.col(td), F.col("pressure_hpa"))
    with_tv = levels.withColumn("_tv", tv)
    dz = layer_thickness(F.lag("pressure_hpa").over(w), F.col("pressure_hpa"), F.lag("_tv").over(w), F.col("_tv"))
    return (with_tv.withColumn("_dz", dz)
            .withColumn(out, F.coalesce(F.sum("_dz").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)))
            .drop("_tv", "_dz"))


def derive_heights(levels: DataFrame, keys: Sequence[str], tie: Sequence[str] = (),
                   supplied: str = "height_m", out: str = "height_out_m", relative: bool = False) -> DataFrame:
    """Supplied heights when every level of the sounding has one, else hypsometric ones.

    ``height_ref`` is ``msl`` for supplied heights and ``lowest_level`` for
    derived ones.  With ``relative=True`` supplied heights are taken relative
    to the first level, so that both kinds start at 0.
    """
    w_all = whole_sounding(keys, tie)
    complete = F.min(F.col(supplied).isNotNull().cast("int")).over(w_all) == 1
    derived = with_hypsometric_height(levels, keys, tie, out="_derived")
    first_height = F.first(supplied).over(w_all)
    supplied_out = (F.col(supplied) - first_height) if relative else F.col(supplied)
    return (derived.withColumn("_complete", complete)
            .withColumn(out, F.when(F.col("_complete"), supplied_out).otherwise(F.col("_derived")))
            .withColumn("height_ref", F.when(F.col("_complete"), F.lit("msl")).otherwise(F.lit("lowest_level")))
            .drop("_derived", "_complete"))


def interpolate_heights(levels: DataFrame, keys: Sequence[str], targets: Sequence[int],
                        tie: Sequence[str] = (), height="height_m") -> DataFrame:
    """Height at each target pressure, linear in pressure between the two bracketing levels.

    Each level forms a bracket with the next one up, half-open at the upper
    end; the top level closes the last bracket.  A target equal to a level
    takes that level's height.  No extrapolation; a sounding needs two levels.
    """
    w = sounding_window(keys, tie)
    tarr = F.array(*[F.lit(int(t)) for t in targets])
    p0, z0 = F.col("pressure_hpa"), F.col(height)
    p1, z1 = F.col("_p_up"), F.col("_z_up")
    is_top = F.col("_p_up2").isNull()
    brackets = (levels.select(*keys, "pressure_hpa", F.col(height).alias(height), *tie)
                .withColumn("_p_up", F.lead("pressure_hpa").over(w))
                .withColumn("_z_up", F.lead(height).over(w))
                .withColumn("_p_up2", F.lead("pressure_hpa", 2).over(w))
                .where(F.col("_p_up").isNotNull()))
    inside = F.filter(tarr, lambda x: (x <= p0) & ((x > p1) | (is_top & (x >= p1))))
    exploded = brackets.select(*keys, p0.alias("_p0"), z0.alias("_z0"), p1.alias("_p1"), z1.alias("_z1"),
                               F.explode(inside).alias("target_hpa"))
    x = F.col("target_hpa").cast("double")
    frac = F.try_divide(F.col("_p0") - x, F.col("_p0") - F.col("_p1"))
    h = F.when(x == F.col("_p0"), F.col("_z0")).when(x == F.col("_p1"), F.col("_z1")) \
        .otherwise(F.col("_z0") + frac * (F.col("_z1") - F.col("_z0")))
    # A target equal to a repeated pressure can fall in two zero-width brackets; keep one row.
    return (exploded.select(*keys, "target_hpa", h.alias(height))
            .groupBy(*keys, "target_hpa").agg(F.first(height).alias(height)))
