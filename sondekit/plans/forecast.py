"""Forecast soundings from landed model point samples, and their diagnostics.

``forecast_profiles`` is the canonical profile table: latest fetch per
sample, quality-checked levels, terrain, hypsometric heights and lead hours.
Every per-sounding job below starts from it.  The whole chain plans as one
exchange of the samples on the run key (run_id, site_id, model, init_time),
which every later window and per-sounding aggregate reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import BARB_TARGET_LEVELS, FORECAST_KEY, HEIGHT_TARGET_LEVELS, KELVIN, RUN_KEY
from sondekit.functions import thermo, wind
from sondekit.functions.wind import normalize_direction
from sondekit.operators import parcel as parcel_ops
from sondekit.operators.diagnostics import boundary_layer_summary
from sondekit.operators.samples import (assemble_levels, attach_surface_elevation, latest_samples_wide,
                                        quality_control)
from sondekit.sources.sinks import export_profiles
from sondekit.sources.stations import station_catalog
from sondekit.sources.tables import read_table
from sondekit.operators.vertical import (interpolate_heights, sounding_window, whole_sounding,
                                         with_hypsometric_height)

K = list(FORECAST_KEY)

PROFILE_COLUMNS = (*FORECAST_KEY, "forecast_hour", "pressure_hpa", "temp_c", "dewpoint_c", "wind_speed_ms",
                   "wind_dir_deg", "surface_elev_m", "height_m")

SUMMARY_COLUMNS = (*FORECAST_KEY, "inv_base_m", "inv_top_m", "inv_strength_c", "warming_c", "mixing_height_m",
                   "transport_wind_ms", "transport_wind_kmh", "ventilation_index", "crossover_50_c",
                   "crossover_30_c", "wind_850_ms", "mixdown_class", "inversion_text")


def _run_window():
    """Run partition ordered like the sounding window, so later windows reuse its sort."""
    return (Window.partitionBy(*RUN_KEY).orderBy(F.asc("valid_time"), F.desc("pressure_hpa"))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def _sounding_all():
    return (Window.partitionBy(*K).orderBy(F.desc("pressure_hpa"))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def checked_levels(samples: DataFrame) -> DataFrame:
    """Assembled levels with dewpoint and reject reason; NULL-pressure rows hold terrain."""
    return quality_control(latest_samples_wide(samples))


def level_rejects(samples: DataFrame) -> DataFrame:
    """Levels dropped by quality control, with the first rule each breaks."""
    return (checked_levels(samples).where(F.col("pressure_hpa").isNotNull() & F.col("reject_reason").isNotNull())
            .select(*K, "pressure_hpa", "reject_reason"))


def forecast_profiles(samples: DataFrame) -> DataFrame:
    """Quality-checked forecast soundings with heights above the lowest level and lead hours."""
    return profiles_of(checked_levels(samples))


def profiles_of(checked: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Soundings of the levels that passed the check, with the ``carry`` columns of their rows."""
    kept = checked.where(F.col("pressure_hpa").isNull() | F.col("reject_reason").isNull())
    first_valid = F.min(F.when(F.col("pressure_hpa").isNotNull(), F.col("valid_time"))).over(_run_window())
    terrain = F.max(F.when(F.col("pressure_hpa").isNull(), F.col("gz"))).over(_sounding_all())
    lead_us = F.unix_micros("valid_time") - F.unix_micros("_first_valid")
    levels = (kept.withColumn("_first_valid", first_valid)
              .withColumn("surface_elev_m", terrain)
              .where(F.col("pressure_hpa").isNotNull())
              .select(*K, *carry, F.floor(lead_us / F.lit(3_600_000_000)).cast("int").alias("forecast_hour"),
                      "pressure_hpa", F.col("tt").alias("temp_c"), "dewpoint_c",
                      F.col("wspd").alias("wind_speed_ms"),
                      normalize_direction(F.col("wspd"), F.col("wdir")).alias("wind_dir_deg"),
                      "surface_elev_m"))
    return with_hypsometric_height(levels, K).select(*PROFILE_COLUMNS, *carry)


def summary(profiles: DataFrame) -> DataFrame:
    """Boundary-layer diagnostics per forecast sounding."""
    return boundary_layer_summary(profiles, K).select(*SUMMARY_COLUMNS)


def lead_hours(profiles: DataFrame) -> DataFrame:
    """Lead hour of each sounding from the run's first non-empty step and from init time."""
    hours = lambda a, b: F.floor((F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000)).cast("int")
    first_step = F.min("valid_time").over(Window.partitionBy(*RUN_KEY))
    return (profiles.select(*K).distinct()
            .withColumn("_first", first_step)
            .select(*K, hours("valid_time", "_first").alias("lead_first_h"),
                    hours("valid_time", "init_time").alias("lead_init_h")))


# ---------------------------------------------------------------------------
# Per-sounding products over forecast_profiles.


def inversions(diag: DataFrame) -> DataFrame:
    return diag.select(*K, "inv_base_m", "inv_top_m", "inv_strength_c")


def mixing(diag: DataFrame) -> DataFrame:
    return diag.select(*K, "mixing_height_m")


def ventilation(diag: DataFrame) -> DataFrame:
    return diag.select(*K, "mixing_height_m", "transport_wind_ms", "transport_wind_kmh", "ventilation_index")


def mixdown(diag: DataFrame) -> DataFrame:
    return diag.select(*K, "warming_c", "wind_850_ms", "mixdown_class")


def crossovers(profiles: DataFrame) -> DataFrame:
    diag = boundary_layer_summary(profiles, K)
    return diag.select(*K, "surface_dewpoint_c", "crossover_50_c", "crossover_30_c")


def moisture_stability(profiles: DataFrame) -> DataFrame:
    """Vapour pressure, mixing ratio, virtual and potential temperature on every level."""
    e = thermo.vapor_pressure("dewpoint_c")
    r = thermo.mixing_ratio(F.col("pressure_hpa"), F.col("e_hpa"))
    return (profiles.select(*K, "pressure_hpa", "temp_c", "dewpoint_c")
            .withColumn("temp_k", F.col("temp_c") + F.lit(KELVIN))
            .withColumn("dewpoint_k", F.col("dewpoint_c") + F.lit(KELVIN))
            .withColumn("e_hpa", e)
            .withColumn("r_kgkg", r)
            .withColumn("tv_k", thermo.virtual_temperature(F.col("temp_k"), F.col("r_kgkg")))
            .withColumn("theta_k", thermo.potential_temperature(F.col("temp_k"), F.col("pressure_hpa")))
            .select(*K, "pressure_hpa", "temp_k", "dewpoint_k", "e_hpa", "r_kgkg", "tv_k", "theta_k"))


def _with_surface(levels: DataFrame, keys=K) -> DataFrame:
    """Adds the surface parcel (first level with p, T and Td) and its LCL to every level."""
    w_all = whole_sounding(keys)
    usable = F.col("temp_c").isNotNull() & F.col("dewpoint_c").isNotNull()
    sfc = F.first(F.when(usable, F.struct(F.col("pressure_hpa").cast("double").alias("p"),
                                          F.col("temp_c").alias("t"), F.col("dewpoint_c").alias("td"))),
                  ignorenulls=True).over(w_all)
    out = levels.withColumn("_sfc", sfc)
    p_lcl, t_lcl = parcel_ops.lcl_columns(F.col("_sfc.p"), F.col("_sfc.t"), F.col("_sfc.td"))
    return out.withColumn("lcl_pressure_hpa", p_lcl).withColumn("_lcl_t_k", t_lcl)


def lifting_condensation(profiles: DataFrame) -> DataFrame:
    """Pressure and temperature where the lifted surface parcel saturates, per sounding."""
    first = (profiles.withColumn("_n", F.row_number().over(sounding_window(K)))
             .where(F.col("_n") == 1))
    p_lcl, t_lcl = parcel_ops.lcl_columns(F.col("pressure_hpa").cast("double"), F.col("temp_c"), F.col("dewpoint_c"))
    return first.select(*K, p_lcl.alias("lcl_pressure_hpa"), (t_lcl - F.lit(KELVIN)).alias("lcl_temp_c"))


def with_parcel(levels: DataFrame, keys=K) -> DataFrame:
    s = _with_surface(levels, keys)
    t_sfc_k = F.col("_sfc.t") + F.lit(KELVIN)
    t = parcel_ops.parcel_temperature_k(F.col("pressure_hpa").cast("double"), F.col("_sfc.p"), t_sfc_k,
                                        F.col("lcl_pressure_hpa"), F.col("_lcl_t_k"))
    return (s.withColumn("parcel_temp_c", t - F.lit(KELVIN))
            .withColumn("lcl_temp_c", F.col("_lcl_t_k") - F.lit(KELVIN))
            .drop("_sfc", "_lcl_t_k"))


def parcel_profile(profiles: DataFrame) -> DataFrame:
    """Temperature of the lifted surface parcel at every level."""
    return with_parcel(profiles).select(*K, "pressure_hpa", "parcel_temp_c")


def standard_level_heights(profiles: DataFrame, targets=HEIGHT_TARGET_LEVELS) -> DataFrame:
    return interpolate_heights(profiles, K, targets).select(*K, "target_hpa", "height_m")


def resample_winds(levels: DataFrame, keys=K, targets=BARB_TARGET_LEVELS) -> DataFrame:
    """The level nearest each barb target (ties: larger pressure), each chosen level once.

    A sounding's levels are gathered once, a bounded array, and the targets are looked up in it.
    """
    gathered = levels.groupBy(*keys).agg(
        F.collect_list(F.struct("pressure_hpa", "wind_speed_ms", "wind_dir_deg")).alias("_levels"))
    return (gathered.select(*keys, F.inline(_nearest_levels(F.col("_levels"), targets)))
            .select(*keys, "pressure_hpa", (F.col("wind_speed_ms") * F.lit(3.6)).alias("wind_speed_kmh"),
                    "wind_dir_deg"))


def wind_resampling(profiles: DataFrame) -> DataFrame:
    return resample_winds(profiles.where(F.col("height_m") > 0))


def wind_components(profiles: DataFrame) -> DataFrame:
    """u and v of every level, and the polar wind converted back from them."""
    u = wind.wind_u("wind_speed_ms", "wind_dir_deg")
    v = wind.wind_v("wind_speed_ms", "wind_dir_deg")
    return (profiles.select(*K, "pressure_hpa", u.alias("u_ms"), v.alias("v_ms"))
            .withColumn("speed_back_ms", wind.wind_speed("u_ms", "v_ms"))
            .withColumn("dir_back_deg", wind.wind_direction("u_ms", "v_ms")))


def hodograph(levels: DataFrame, keys=K, max_height_m: float = 12000.0) -> DataFrame:
    """Ordered wind components (km/h) with height, above ground and below max_height_m."""
    kept = levels.where((F.col("height_m") > 0) & (F.col("height_m") < max_height_m))
    kmh = F.col("wind_speed_ms") * F.lit(3.6)
    return kept.select(*keys, (F.row_number().over(sounding_window(keys)) - 1).alias("point_ord"),
                       "pressure_hpa", "height_m",
                       wind.wind_u(kmh, F.col("wind_dir_deg")).alias("u_kmh"),
                       wind.wind_v(kmh, F.col("wind_dir_deg")).alias("v_kmh"))


def band_filter(profiles: DataFrame, low_hpa: float = 500.0) -> DataFrame:
    """Lower-atmosphere view: levels at or below the low_hpa surface, above ground."""
    return (profiles.where((F.col("pressure_hpa") >= low_hpa) & (F.col("height_m") > 0))
            .select(*K, "pressure_hpa", "temp_c", "dewpoint_c", "height_m"))


def _nearest_levels(levels, targets) -> Column:
    """The level nearest each target pressure (ties: larger pressure), each level once, from a level array."""
    def nearest(t):
        ranked = F.transform(levels, lambda l: F.struct(F.abs(l["pressure_hpa"].cast("double") - t).alias("d"),
                                                         (-l["pressure_hpa"].cast("double")).alias("neg_p"),
                                                         l.alias("level")))
        return F.array_min(ranked)["level"]
    return F.array_distinct(F.transform(F.array(*[F.lit(float(t)) for t in targets]), nearest))


def _heights_at(levels, targets) -> Column:
    """Height at each target pressure from a level array ordered by pressure descending.

    Same rule as ``interpolate_heights``: each level brackets with the next one
    up, half-open at the upper end except the top bracket; a target equal to a
    level takes its height; no extrapolation.
    """
    n = F.size(levels)
    def at(x):
        def bracket(i):
            p0, p1 = F.get(levels, i)["pressure_hpa"], F.get(levels, i + 1)["pressure_hpa"]
            return (x <= p0) & ((x > p1) | ((i == n - 2) & (x >= p1)))
        hits = F.filter(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), bracket)
        i = F.get(hits, 0)
        lo, hi = F.get(levels, i), F.get(levels, i + 1)
        p0, z0, p1, z1 = lo["pressure_hpa"], lo["height_m"], hi["pressure_hpa"], hi["height_m"]
        h = (F.when(x == p0, z0).when(x == p1, z1)
             .otherwise(z0 + F.try_divide(p0 - x, p0 - p1) * (z1 - z0)))
        return F.when((n >= 2) & (F.size(hits) > 0), F.struct(x.cast("int").alias("target_hpa"), h.alias("height_m")))
    labels = F.transform(F.array(*[F.lit(float(t)) for t in targets]), at)
    return F.array_sort(F.filter(labels, lambda v: v.isNotNull()))


def sounding_products(profiles: DataFrame, zoom: bool = False) -> DataFrame:
    """Every number behind a sounding chart, one nested row per sounding.

    Levels at ground height are dropped first (and, zoomed, levels above
    500 hPa); the parcel, LCL, barbs and height labels come from what is left.
    A zoomed product has no hodograph.

    The parcel and LCL are window columns over the sounding; one aggregate on
    the same key then gathers the sounding's levels (a bounded array: one
    entry per level), and barbs, height labels and the hodograph are
    higher-order functions of that array.  The samples are read once and the
    plan has no joins.
    """
    levels = profiles.where(F.col("height_m") > 0)
    if zoom:
        levels = levels.where(F.col("pressure_hpa") >= 500)
    level_struct = F.struct("pressure_hpa", "temp_c", "dewpoint_c", "wind_speed_ms", "wind_dir_deg", "height_m",
                            "parcel_temp_c")
    by_p_desc = lambda arr: F.array_sort(arr, lambda a, b: F.when(a.pressure_hpa > b.pressure_hpa, -1)
                                         .when(a.pressure_hpa < b.pressure_hpa, 1).otherwise(0))
    per_sounding = (with_parcel(levels).groupBy(*K)
                    .agg(by_p_desc(F.collect_list(level_struct)).alias("levels"),
                         F.first("lcl_pressure_hpa").alias("lcl_pressure_hpa"),
                         F.first("lcl_temp_c").alias("lcl_temp_c")))
    lv = F.col("levels")
    kmh = lambda l: l["wind_speed_ms"] * F.lit(3.6)
    barbs = F.transform(by_p_desc(_nearest_levels(lv, BARB_TARGET_LEVELS)),
                        lambda l: F.struct(l["pressure_hpa"].alias("pressure_hpa"), kmh(l).alias("wind_speed_kmh"),
                                           l["wind_dir_deg"].alias("wind_dir_deg")))
    cols = [*K, "levels", barbs.alias("barbs"), "lcl_pressure_hpa", "lcl_temp_c"]
    if not zoom:
        hodo = F.transform(F.filter(lv, lambda l: l["height_m"] < 12000.0), lambda l: F.struct(
            l["pressure_hpa"].alias("pressure_hpa"), l["height_m"].alias("height_m"),
            wind.wind_u(kmh(l), l["wind_dir_deg"]).alias("u_kmh"),
            wind.wind_v(kmh(l), l["wind_dir_deg"]).alias("v_kmh")))
        cols.append(hodo.alias("hodograph"))
    return per_sounding.select(*cols, _heights_at(lv, HEIGHT_TARGET_LEVELS).alias("height_labels"),
                               F.lit(zoom).alias("zoom"))


def product_catalog(profiles: DataFrame, stations: DataFrame) -> DataFrame:
    """Index row per sounding: valid time, elevation labels and product name.

    ``stations`` is the typed station dimension; the first station (by file
    line) whose upper-cased code equals the site id labels the sounding; the
    lookup has one row per code, bounded by the size-checked station list,
    so it is broadcast.
    """
    first_by_code = (stations.groupBy("code_upper")
                     .agg(F.min_by(F.col("elev_m"), F.col("line_no")).alias("station_elev_m")))
    per = (profiles.groupBy(*K).agg(F.first("forecast_hour").alias("forecast_hour"),
                                    F.min_by(F.col("surface_elev_m"), F.col("pressure_hpa") * -1).alias("_terrain")))
    joined = per.join(first_by_code, per.site_id == first_by_code.code_upper, "left")
    model_elev = F.col("_terrain").cast("int")
    model_elev = (F.when((model_elev < 0) & (F.col("station_elev_m") > 0), model_elev + F.col("station_elev_m"))
                  .otherwise(model_elev))
    site = F.translate(F.col("site_id"), ",.-", "")
    name = F.format_string("%s_%s_fx_%s_%sUTCp%d_skewT", site, F.col("model"), F.date_format("init_time", "yyyyMMdd"),
                           F.date_format("init_time", "HH"), F.col("forecast_hour"))
    return joined.select(*K, "forecast_hour",
                         F.date_format("valid_time", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("valid_iso"),
                         F.col("station_elev_m").cast("int").alias("station_elev_m"),
                         model_elev.cast("int").alias("model_elev_m"), name.alias("product_name"))


def sample_assembly(samples: DataFrame) -> DataFrame:
    return assemble_levels(samples)


def level_quality_control(samples: DataFrame) -> DataFrame:
    """Each assembled level with its dew point and the first rule it breaks (NULL when kept)."""
    return quality_control(assemble_levels(samples)).select(*K, "pressure_hpa", "dewpoint_c", "reject_reason")


def surface_elevation_attach(samples: DataFrame) -> DataFrame:
    return attach_surface_elevation(samples)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def profiles_from(spark, base_dir) -> DataFrame:
    return forecast_profiles(read_table(spark, base_dir, "model_samples"))


def summary_from(spark, base_dir) -> DataFrame:
    return summary(profiles_from(spark, base_dir))


def run_forecast_profiles(spark, base_dir):
    return profiles_from(spark, base_dir)


def run_boundary_layer_summary(spark, base_dir):
    return summary_from(spark, base_dir)


def run_detect_inversions(spark, base_dir):
    return inversions(summary_from(spark, base_dir))


def run_mixing_height(spark, base_dir):
    return mixing(summary_from(spark, base_dir))


def run_ventilation_index(spark, base_dir):
    return ventilation(summary_from(spark, base_dir))


def run_mixdown_class(spark, base_dir):
    return mixdown(summary_from(spark, base_dir))


def run_crossover_temperatures(spark, base_dir):
    return crossovers(profiles_from(spark, base_dir))


def run_moisture_stability_columns(spark, base_dir):
    return moisture_stability(profiles_from(spark, base_dir))


def run_lifting_condensation_level(spark, base_dir):
    return lifting_condensation(profiles_from(spark, base_dir))


def run_parcel_profile(spark, base_dir):
    return parcel_profile(profiles_from(spark, base_dir))


def run_standard_level_heights(spark, base_dir):
    return standard_level_heights(profiles_from(spark, base_dir))


def run_wind_resampling(spark, base_dir):
    return wind_resampling(profiles_from(spark, base_dir))


def run_wind_components(spark, base_dir):
    return wind_components(profiles_from(spark, base_dir))


def run_hodograph_series(spark, base_dir):
    return hodograph(profiles_from(spark, base_dir))


def run_sounding_products(spark, base_dir):
    return sounding_products(profiles_from(spark, base_dir))


def run_product_catalog(spark, base_dir):
    return product_catalog(profiles_from(spark, base_dir), station_catalog(read_table(spark, base_dir, "stations")))


def run_forecast_lead_hours(spark, base_dir):
    return lead_hours(profiles_from(spark, base_dir))


def run_forecast_band_filter(spark, base_dir):
    return band_filter(profiles_from(spark, base_dir))


def run_sample_assembly(spark, base_dir):
    return sample_assembly(read_table(spark, base_dir, "model_samples"))


def run_level_quality_control(spark, base_dir):
    return level_quality_control(read_table(spark, base_dir, "model_samples"))


def run_surface_elevation_attach(spark, base_dir):
    return surface_elevation_attach(read_table(spark, base_dir, "model_samples"))


def run_level_rejects(spark, base_dir):
    return level_rejects(read_table(spark, base_dir, "model_samples"))


def run_profile_export(spark, base_dir):
    """Every forecast sounding in the columns of exchanged profile files, heights in decametres."""
    return export_profiles(profiles_from(spark, base_dir), FORECAST_KEY, height_unit="dam")
