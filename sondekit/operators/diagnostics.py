"""Boundary-layer diagnostics of soundings: inversion, mixing height, ventilation, mix-down.

One window chain and one aggregate per sounding; every window shares the
sounding partition and order, so the plan needs a single exchange and sort
(none at all when the input is already partitioned by the sounding key or
a prefix of it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondekit.functions.thermo import crossover_temperature, potential_temperature_c
from sondekit.operators.vertical import sounding_window, whole_sounding

# Parameters of the diagnostics.
INVERSION_MAX_BASE_M = 2000.0
MIXING_TOLERANCE_K = 1.0
PLAUSIBLE_MAX_WARMING_C = 3.0
PLAUSIBLE_MIN_WIND_MS = 10.0
STRONG_MIN_WARMING_C = 5.0
CROSSOVER_RH = (50, 30)

# Text of the diagnostics report.
INVERSION_TEXT = ("Inversion: base ~%s m, top ~%s m; strength ΔT ≈ %s °C. "
                  "Estimated surface warming to break to top ≈ %s °C.")
NO_INVERSION_TEXT = "No inversion detected within 2 km AGL."

DIAGNOSTIC_COLUMNS = ("inv_base_m", "inv_top_m", "inv_strength_c", "warming_c", "mixing_height_m",
                      "transport_wind_ms", "transport_wind_kmh", "ventilation_index", "crossover_50_c",
                      "crossover_30_c", "wind_850_ms", "mixdown_class", "inversion_text")


def level_flags(levels: DataFrame, keys: Sequence[str], tie: Sequence[str] = (),
                max_base_m: float = INVERSION_MAX_BASE_M, tolerance_k: float = MIXING_TOLERANCE_K) -> DataFrame:
    """Per-level window results the diagnostics aggregate over.

    n numbers levels from 1 at the surface; ``up`` marks a level whose next
    level is strictly warmer; ``base_cand`` also needs the next level higher
    and the level at or below ``max_base_m``; ``base_n`` is the first such
    level; ``mix_h`` is the greatest height within ``tolerance_k`` of the
    surface potential temperature.
    """
    w = sounding_window(keys, tie)
    w_all = whole_sounding(keys, tie)
    t, z = F.col("temp_c"), F.col("height_m")
    staged = (levels
              .withColumn("theta_k", potential_temperature_c(t, F.col("pressure_hpa")))
              .withColumn("n", F.row_number().over(w))
              .withColumn("_t_next", F.lead("temp_c").over(w))
              .withColumn("_z_next", F.lead("height_m").over(w))
              .withColumn("theta_sfc", F.first("theta_k").over(w_all)))
    up = F.coalesce(F.col("_t_next") > t, F.lit(False))
    cand = up & F.coalesce(F.col("_z_next") > z, F.lit(False)) & (z <= F.lit(max_base_m))
    staged = staged.withColumn("up", up).withColumn("base_cand", cand)
    return (staged
            .withColumn("base_n", F.min(F.when(F.col("base_cand"), F.col("n"))).over(w_all))
            .withColumn("mix_h", F.max(F.when(F.col("theta_k") - F.col("theta_sfc") <= F.lit(tolerance_k), z))
                        .over(w_all)))


def inversion_aggs():
    """Aggregates of the lowest inversion: base, top and the top's potential temperature."""
    base = F.min_by(F.struct(F.col("height_m").alias("z"), F.col("temp_c").alias("t")),
                    F.when(F.col("base_cand"), F.col("n")))
    top = F.min_by(F.struct(F.col("height_m").alias("z"), F.col("temp_c").alias("t"),
                            F.col("theta_k").alias("theta")),
                   F.when((F.col("n") > F.col("base_n")) & ~F.col("up"), F.col("n")))
    return [base.alias("_base"), top.alias("_top")]


def summarize(flags: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One diagnostics row per sounding from the per-level flags."""
    aggs = inversion_aggs() + [
        F.max("mix_h").alias("mixing_height_m"),
        F.avg(F.when(F.col("height_m") <= F.greatest(F.col("mix_h"), F.lit(1.0)), F.col("wind_speed_ms")))
        .alias("transport_wind_ms"),
        F.min_by(F.struct(F.col("theta_k").alias("theta"), F.col("dewpoint_c").alias("td")), F.col("n")).alias("_sfc"),
        F.min_by(F.col("wind_speed_ms"), F.when(F.col("pressure_hpa") == 850, F.col("n"))).alias("wind_850_ms"),
        F.max((F.col("pressure_hpa") == 850).cast("int")).alias("_has_850"),
    ] + [F.first(c).alias(c) for c in carry]
    out = flags.groupBy(*keys).agg(*aggs)
    has_inv = F.col("_base").isNotNull()
    warming = F.when(has_inv, F.col("_top.theta") - F.col("_sfc.theta"))
    out = (out
           .withColumn("inv_base_m", F.col("_base.z"))
           .withColumn("inv_top_m", F.when(has_inv, F.col("_top.z")))
           .withColumn("inv_strength_c", F.when(has_inv, F.col("_top.t") - F.col("_base.t")))
           .withColumn("warming_c", warming)
           .withColumn("transport_wind_kmh", F.col("transport_wind_ms") * F.lit(3.6))
           .withColumn("ventilation_index", F.col("mixing_height_m") * F.col("transport_wind_ms"))
           .withColumn("crossover_50_c", crossover_temperature(F.col("_sfc.td"), CROSSOVER_RH[0]))
           .withColumn("crossover_30_c", crossover_temperature(F.col("_sfc.td"), CROSSOVER_RH[1]))
           .withColumn("surface_dewpoint_c", F.col("_sfc.td"))
           .withColumn("mixdown_class", mixdown_class(F.col("_has_850") == 1, F.col("warming_c"),
                                                      F.col("wind_850_ms")))
           .withColumn("inversion_text", inversion_text()))
    return out.drop("_base", "_top", "_sfc", "_has_850")


def mixdown_class(has_850, warming, wind_850):
    """First true of: no 850 hPa level; weak inversion with strong wind aloft; strong inversion; else limited."""
    return (F.when(~has_850, F.lit("no_850"))
            .when((warming <= PLAUSIBLE_MAX_WARMING_C) & (wind_850 >= PLAUSIBLE_MIN_WIND_MS), F.lit("plausible"))
            .when(warming > STRONG_MIN_WARMING_C, F.lit("strong_inversion"))
            .otherwise(F.lit("limited")))


def fixed_text(c, digits: int):
    """A number as fixed-point text: rounded half to even on its exact binary value, no digit grouping.

    ``format_number`` rounds the double itself, so 0.35 (stored just below
    0.35) gives 0.3 and 2.5 gives 2, as printf-style formatting of the value
    does; rounding the decimal form first (``bround``) would give 0.4.
    """
    return F.regexp_replace(F.format_number(F.col(c) if isinstance(c, str) else c, digits), ",", "")


def inversion_text():
    """Report line with heights to whole metres and temperatures to a tenth of a degree."""
    text = F.format_string(INVERSION_TEXT, fixed_text("inv_base_m", 0), fixed_text("inv_top_m", 0),
                           fixed_text("inv_strength_c", 1), fixed_text("warming_c", 1))
    return F.when(F.col("inv_base_m").isNotNull(), text).otherwise(F.lit(NO_INVERSION_TEXT))


def boundary_layer_summary(levels: DataFrame, keys: Sequence[str], tie: Sequence[str] = (),
                           carry: Sequence[str] = ()) -> DataFrame:
    """Diagnostics per sounding from levels with pressure_hpa, temp_c, dewpoint_c, wind_speed_ms, height_m.

    Heights are used as given (relative to the lowest level for a summary that
    matters: the 2000 m base limit is above the lowest level).
    """
    return summarize(level_flags(levels, keys, tie), keys, carry)
