"""Reports over forecast diagnostics and landed samples for planning and operations.

All of them are aggregates: partial aggregation on the map side keeps the
shuffle small even when one site holds a large share of the samples, and
results are one row per group, never a collected list of a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import FORECAST_KEY, STEP_H, WINDOW_H
from sondekit.functions.numeric import latest_first_order, sample_value
from sondekit.plans import forecast
from sondekit.sources.tables import read_table

HOUR_US = 3_600_000_000

# Percentile ranks and relative accuracy (1 / accuracy of the group size) of the mixing-height report.
MIXING_PERCENTILES = (0.1, 0.5, 0.9)
PERCENTILE_ACCURACY = 1000

# Relative standard deviation of the distinct-site estimate: five of them are the 5 % that a count may be off.
DISTINCT_SITES_RSD = 0.01

# A run is late when its first sample landed more than this many hours after init time.
LATE_AFTER_H = 24.0


def _hours_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(HOUR_US)


def lead_init_hours(df: DataFrame) -> DataFrame:
    """Whole hours, rounded down, from init time to valid time."""
    return df.withColumn("lead_h", F.floor(_hours_between(F.col("valid_time"), F.col("init_time"))).cast("int"))


def latest_run_per_valid_time(summary: DataFrame, cols: list[str]) -> DataFrame:
    """Per (site, model, valid time) the sounding of the latest init time (ties: largest run id).

    An aggregate with ``max_by`` rather than a rank window: it combines on the
    map side, so a hot site does not gather all its rows before reducing.
    (init_time, run_id) is unique per site, model and valid time, so one
    ``max_by`` per column over the same fixed-width key picks every column
    from the same sounding, and numeric columns stay in a hash aggregate.
    """
    order = latest_first_order("init_time", "run_id", smaller_id_first=False)
    return (summary.groupBy("site_id", "model", "valid_time")
            .agg(*[F.max_by(c, order).alias(c) for c in cols]))


def inversion_periods(summary: DataFrame, step_h: int = STEP_H) -> DataFrame:
    """Unbroken periods of inversion per site and model, across forecast runs, and when each breaks up.

    Soundings with an inversion belong to one period while each is at most a forecast step after the last.
    ``breakup_time`` is the first sounding after the period if it follows within a step, else NULL: then the
    end is unknown.
    """
    latest = latest_run_per_valid_time(summary, ["inv_base_m", "inv_strength_c", "warming_c", "ventilation_index"])
    series = Window.partitionBy("site_id", "model").orderBy("valid_time")
    capped = F.col("inv_base_m").isNotNull()
    near = lambda earlier, later: F.coalesce(_hours_between(later, earlier) <= step_h, F.lit(False))
    before = F.lag(F.when(capped, F.col("valid_time"))).over(series)
    after = F.lead("valid_time").over(series)
    starts = (capped & ~near(before, F.col("valid_time"))).cast("int")
    period = F.sum("_starts").over(series.rowsBetween(Window.unboundedPreceding, 0))
    return (latest.withColumn("_starts", starts).withColumn("_next", F.when(near(F.col("valid_time"), after), after))
            .withColumn("_period", period).where(capped)
            .groupBy("site_id", "model", "_period")
            .agg(F.min("valid_time").alias("first_valid_time"), F.max("valid_time").alias("last_valid_time"),
                 F.max_by("_next", "valid_time").alias("breakup_time"), F.count("*").alias("soundings"),
                 F.max("inv_strength_c").alias("max_strength_c"), F.max("warming_c").alias("max_warming_c"),
                 F.min("ventilation_index").alias("min_ventilation_index"))
            .drop("_period"))


def site_daily_ventilation(summary: DataFrame) -> DataFrame:
    """Worst, best and mean ventilation per site, model and valid date, with the share of inversions."""
    latest = latest_run_per_valid_time(summary, ["ventilation_index", "inv_base_m"])
    return (latest.groupBy("site_id", "model", F.to_date("valid_time").alias("valid_date"))
            .agg(F.count("*").alias("soundings"), F.min("ventilation_index").alias("min_vi"),
                 F.max("ventilation_index").alias("max_vi"), F.avg("ventilation_index").alias("mean_vi"),
                 F.avg(F.col("inv_base_m").isNotNull().cast("double")).alias("inversion_share")))


def mixdown_class_counts(summary: DataFrame) -> DataFrame:
    """Soundings per model, lead hour and mix-down class, and their share of the model and lead."""
    counts = (lead_init_hours(summary).groupBy("model", "lead_h", "mixdown_class")
              .agg(F.count("*").alias("soundings")))
    total = F.sum("soundings").over(Window.partitionBy("model", "lead_h"))
    return counts.withColumn("share", F.col("soundings") / total)


def model_intercomparison(summary: DataFrame) -> DataFrame:
    """Spread of mixing height and transport wind between models at one site and valid time."""
    latest = latest_run_per_valid_time(summary, ["mixing_height_m", "transport_wind_ms", "mixdown_class"])
    return (latest.groupBy("site_id", "valid_time")
            .agg(F.count("*").cast("int").alias("models"),
                 F.min("mixing_height_m").alias("mix_min_m"), F.max("mixing_height_m").alias("mix_max_m"),
                 F.min("transport_wind_ms").alias("wind_min_ms"), F.max("transport_wind_ms").alias("wind_max_ms"),
                 F.min(F.coalesce("mixdown_class", F.lit(""))).alias("_lo"),
                 F.max(F.coalesce("mixdown_class", F.lit(""))).alias("_hi"))
            .where(F.col("models") >= 2)
            .withColumn("classes_agree", F.col("_lo") == F.col("_hi"))
            .drop("_lo", "_hi"))


def mixing_height_percentiles(summary: DataFrame, percentiles=MIXING_PERCENTILES,
                              accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of mixing height per model and lead hour.

    ``percentile_approx`` keeps a bounded sketch per group, so a large group
    is never sorted in one task; its rank error is at most 1/accuracy of the
    group size.  The count is exact.
    """
    pct = F.percentile_approx("mixing_height_m", list(percentiles), accuracy)
    out = (lead_init_hours(summary).where(F.col("mixing_height_m").isNotNull())
           .groupBy("model", "lead_h").agg(F.count("*").alias("n"), pct.alias("_p")))
    return out.select("model", "lead_h", "n", *[F.col("_p")[i].alias(f"p{int(round(q * 100))}_m")
                                                 for i, q in enumerate(percentiles)])


def distinct_sites_daily(samples: DataFrame, rsd: float = DISTINCT_SITES_RSD) -> DataFrame:
    """Approximate distinct sites (HyperLogLog++) and exact rows per model and valid date."""
    return (samples.groupBy("model", F.to_date("valid_time").alias("valid_date"))
            .agg(F.approx_count_distinct("site_id", rsd).alias("sites"), F.count("*").alias("rows")))


def late_sample_audit(samples: DataFrame, late_after_h: float = LATE_AFTER_H) -> DataFrame:
    """Runs whose first sample landed late, their fetch span, and rows fetched more than once.

    One sample that landed in time rules its run out, so those of a run are combined where they are read:
    only samples that landed late are compared with each other across the shuffle.
    """
    in_time = F.coalesce(_hours_between(F.col("fetched_at"), F.col("init_time")) <= late_after_h, F.lit(False))
    if_late = [F.when(~F.col("_in_time"), F.col(c)).alias(c) for c in ("valid_time", "variable", "pressure_hpa")]
    per_sample = (samples.withColumn("_in_time", in_time).groupBy("run_id", "_in_time", *if_late)
                  .agg(F.count("*").alias("copies"), F.min("fetched_at").alias("first"),
                       F.max("fetched_at").alias("last"), F.first("site_id").alias("site_id"),
                       F.first("model").alias("model"), F.first("init_time").alias("init_time")))
    runs = (per_sample.groupBy("run_id")
            .agg(F.first("site_id").alias("site_id"), F.first("model").alias("model"),
                 F.first("init_time").alias("init_time"), F.min("first").alias("first_fetch"),
                 F.max("last").alias("last_fetch"), F.bool_or("_in_time").alias("_in_time"),
                 F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(F.lit(0))).cast("long")
                 .alias("refetched")))
    delay = _hours_between(F.col("first_fetch"), F.col("init_time")).cast("double")
    return (runs.where(~F.col("_in_time")).withColumn("delay_h", delay).where(F.col("delay_h") > late_after_h)
            .select("run_id", "site_id", "model", "init_time", "first_fetch", "last_fetch", "delay_h", "refetched"))


def coverage_report(samples: DataFrame, window_h: int = WINDOW_H, step_h: int = STEP_H) -> DataFrame:
    """Sample requests, hits, misses and hit percentage per model and overall, with empty steps and failed runs.

    A sample is a (run, valid time, variable, level); it is a hit when its
    latest fetch holds a usable value.  Empty steps are the run's 0..48 h
    steps without any row.
    """
    order = latest_first_order("fetched_at", "sample_id")
    per_sample = (samples.groupBy("model", "run_id", "init_time", "valid_time", "variable", "pressure_hpa")
                  .agg(F.max_by(sample_value("value").isNotNull(), order).alias("hit")))
    lead_s = F.unix_seconds("valid_time") - F.unix_seconds("init_time")
    on_grid = (lead_s >= 0) & (lead_s <= window_h * 3600) & (lead_s % (step_h * 3600) == 0)
    steps = window_h // step_h + 1
    runs = (per_sample.groupBy("model", "run_id")
            .agg(F.count("*").alias("requests"), F.count_if("hit").alias("hits"),
                 F.count_distinct(F.when(on_grid, F.col("valid_time"))).alias("steps_present")))
    out = (runs.rollup("model")
           .agg(F.sum("requests").cast("long").alias("requests"), F.sum("hits").cast("long").alias("hits"),
                F.sum(F.lit(steps) - F.col("steps_present")).cast("long").alias("empty_steps"),
                F.count_if(F.col("hits") == 0).cast("long").alias("failed_runs")))
    hit_pct = F.coalesce(F.try_divide(F.col("hits") * F.lit(100.0), F.col("requests")), F.lit(0.0))
    return out.select("model", "requests", "hits", (F.col("requests") - F.col("hits")).alias("misses"),
                      hit_pct.alias("hit_pct"), "empty_steps", "failed_runs")


def duplicate_file_report(obs_files: DataFrame, fx_files: DataFrame) -> DataFrame:
    """Landed paths that arrived more than once, with their span and number of distinct contents.

    Content is hashed before the shuffle, so only 32 bytes per landing move.
    """
    def landings(files: DataFrame, source: str) -> DataFrame:
        return files.select(F.lit(source).alias("source"), "file_path", "landed_at",
                            F.sha2(F.col("content"), 256).alias("_digest"))
    both = landings(obs_files, "obs").unionByName(landings(fx_files, "fx"))
    return (both.groupBy("source", "file_path")
            .agg(F.count("*").alias("landings"), F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"), F.count_distinct("_digest").alias("versions"))
            .where(F.col("landings") > 1))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def run_site_daily_ventilation(spark, base_dir):
    return site_daily_ventilation(forecast.summary_from(spark, base_dir))


def run_mixdown_class_counts(spark, base_dir):
    return mixdown_class_counts(forecast.summary_from(spark, base_dir))


def run_model_intercomparison(spark, base_dir):
    return model_intercomparison(forecast.summary_from(spark, base_dir))


def run_mixing_height_percentiles(spark, base_dir):
    return mixing_height_percentiles(forecast.summary_from(spark, base_dir))


def run_distinct_sites_daily(spark, base_dir):
    return distinct_sites_daily(read_table(spark, base_dir, "model_samples"))


def run_late_sample_audit(spark, base_dir):
    return late_sample_audit(read_table(spark, base_dir, "model_samples"))


def run_coverage_report(spark, base_dir):
    return coverage_report(read_table(spark, base_dir, "model_samples"))


def run_duplicate_file_report(spark, base_dir):
    return duplicate_file_report(read_table(spark, base_dir, "obs_files"), read_table(spark, base_dir, "fx_files"))


def run_inversion_periods(spark, base_dir):
    return inversion_periods(forecast.summary(forecast.profiles_from(spark, base_dir)))
