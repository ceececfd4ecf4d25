"""Requests to soundings: load every routed request from its source, list downloads, verify forecasts.

``load_soundings`` resolves and routes a table of requests and joins each
route to the table that serves it (uploads, observed files, station
forecasts, gridded samples), giving one canonical level table.  Each source
join is an equi-join on the natural key of the sounding; adaptive execution
splits a hot key (one station is requested far more than the others) into
several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import CANVAS_PX, MS_KMH, STANDARD_LEVELS
from sondekit.plans import catalog, forecast
from sondekit.plans import requests as request_plans
from sondekit.session import checkpoint_root
from sondekit.sources import files
from sondekit.sources.stations import first_station_by, station_catalog
from sondekit.sources.tables import read_table

# Public endpoints of the observed-sounding archive, the station-forecast
# file server and the map service (WMS and WCS).
OBSERVED_URL = "https://weather.uwyo.edu/wsgi/sounding?datetime=%s%%20%s:00:00&id=%s&type=TEXT:CSV"
STATION_FORECAST_URL = "https://dd.weather.gc.ca/%s/WXO-DD/vertical_profile/forecast/csv/ProgTephi_%s_%s.csv"
MAP_SERVICE_URL = "https://geo.weather.gc.ca/geomet"


LEVEL_COLUMNS = ("pressure_hpa", "temp_c", "dewpoint_c", "wind_dir_deg", "wind_speed_ms", "height_m")

# Epoch instant standing in for "no time" in the join key of uploads.
NO_TIME = "1970-01-01 00:00:00"


def _source_levels(user_levels: DataFrame, observed: DataFrame, station_fx: DataFrame,
                   profiles: DataFrame) -> DataFrame:
    """Levels of all four sources in one table, keyed by (source, key text, key time)."""
    no_time = F.lit(NO_TIME).cast("timestamp")
    kmh = lambda c: F.col(c) / F.lit(MS_KMH)
    up = user_levels.select(F.lit("user_file").alias("source"), F.col("file_path").alias("_k"),
                            no_time.alias("_t"), F.lit(None).cast("timestamp").alias("_init"),
                            F.lit(None).cast("timestamp").alias("_valid"), "forecast_hour", "pressure_hpa", "temp_c",
                            "dewpoint_c", "wind_dir_deg", kmh("wind_speed_kmh").alias("wind_speed_ms"), "height_m")
    ob = observed.select(F.lit("observed").alias("source"), F.col("wmo_id").cast("string").alias("_k"),
                         F.col("valid_time").alias("_t"), F.col("valid_time").alias("_init"),
                         F.col("valid_time").alias("_valid"), F.lit(0).alias("forecast_hour"), *LEVEL_COLUMNS)
    sf = station_fx.select(F.lit("station_forecast").alias("source"), F.col("station_code").alias("_k"),
                           F.col("init_time").alias("_t"), F.col("init_time").alias("_init"),
                           F.col("valid_time").alias("_valid"), "forecast_hour", "pressure_hpa", "temp_c",
                           "dewpoint_c", "wind_dir_deg", kmh("wind_speed_kmh").alias("wind_speed_ms"), "height_m")
    gr = profiles.select(F.lit("gridded").alias("source"), F.concat_ws("|", "site_id", "model").alias("_k"),
                         F.col("init_time").alias("_t"), F.col("init_time").alias("_init"),
                         F.col("valid_time").alias("_valid"), "forecast_hour",
                         F.col("pressure_hpa").cast("double").alias("pressure_hpa"), "temp_c", "dewpoint_c",
                         "wind_dir_deg", "wind_speed_ms", "height_m")
    return up.unionByName(ob).unionByName(sf).unionByName(gr)


def sampled_site(site: Column, lat: str, lon: str) -> Column:
    """A site together with its place, to a hundredth of a degree."""
    return F.concat_ws("@", site, *(F.rint(F.col(c) * 100).cast("long").cast("string") for c in (lat, lon)))


def requested_keys(routed: DataFrame) -> DataFrame:
    """Routed requests with the key (source, ``_k``, ``_t``) under which their sounding lands."""
    src = F.col("source")
    # Samples carry the plain station code, or the coordinates of a point; site_id may add the station's number.
    # Stations may share a code, so the place counts too.
    key = (F.when(src == "user_file", F.col("input_file"))
           .when(src == "observed", F.col("wmo_id").cast("string"))
           .when(src == "station_forecast", F.col("station_code"))
           .when(src == "gridded", F.concat_ws("|", sampled_site(F.coalesce("station_code", "site_id"), "res_lat", "res_lon"), "req_model")))
    key_time = F.when(src == "user_file", F.lit(NO_TIME).cast("timestamp")).otherwise(F.col("req_time"))
    return (routed.where(src.isin("user_file", "observed", "station_forecast", "gridded"))
            .select("request_id", "source", "site_id", F.col("req_model").alias("model"), "req_time",
                    key.alias("_k"), key_time.alias("_t")))


def requested_only(landed: DataFrame, routed: DataFrame, source: str, key: Column, time: Column) -> DataFrame:
    """The landed rows of soundings that some request asks of ``source``, so that no others are parsed."""
    wanted = requested_keys(routed).where(F.col("source") == source).select("_k", "_t")
    return landed.join(wanted, (key.cast("string") == F.col("_k")) & (time == F.col("_t")), "left_semi")


def load_soundings(routed: DataFrame, rejected: DataFrame, user_levels: DataFrame, observed: DataFrame,
                   station_fx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Canonical levels of every request from the source its route names, and what became of the others.

    ``status`` is ``loaded`` on level rows.  A request whose source has not landed yet has one row ``waiting``, a
    rejected one (``request_id``, ``reason``) one row ``rejected``; their level columns are NULL.  All sources are
    stacked under one key (source, key text, key time), so requests meet their levels in a single equi-join, and a
    hot key is split by adaptive skew-join handling.  The site of gridded ``profiles`` is a ``sampled_site``.  Of several runs for one sounding the latest run id counts.
    """
    r = requested_keys(routed)
    newest = F.max("run_id").over(Window.partitionBy("site_id", "model", "init_time"))
    profiles = profiles.withColumn("_newest", newest).where("run_id = _newest")
    joined = r.join(_source_levels(user_levels, observed, station_fx, profiles), ["source", "_k", "_t"], "left")
    landed = F.col("pressure_hpa").isNotNull()
    init = F.coalesce(F.col("_init"), F.col("req_time"))
    lead = F.make_dt_interval(F.lit(0), F.coalesce("forecast_hour", F.lit(0)))
    valid = F.coalesce(F.col("_valid"), F.col("req_time") + lead)
    served = joined.select("request_id", F.when(landed, "loaded").otherwise("waiting").alias("status"),
                           F.lit(None).cast("string").alias("reason"), "source", "site_id", "model",
                           init.alias("init_time"), valid.alias("valid_time"), "forecast_hour", *LEVEL_COLUMNS)
    refused = rejected.select("request_id", F.lit("rejected").alias("status"), "reason")
    return served.unionByName(refused, allowMissingColumns=True)


# ---------------------------------------------------------------------------
# Download list.


def planned_addresses(plan: DataFrame, service_url: str = MAP_SERVICE_URL) -> DataFrame:
    """Addresses (``kind``, ``url``) of planned point values, from one pass over the plan.

    Each row asks for its point value.  Terrain can also come as a raster, and the levels of a variable as one
    column, which only the row of the lowest level asks for.  Coordinates have four decimals; boxes are written
    latitude first.
    """
    width, height = CANVAS_PX
    top, *_, bottom = sorted(STANDARD_LEVELS)
    rows = plan.select(
        "variable", "pressure_hpa", "level_dim", "pix_i", "pix_j", F.url_encode("layer_name").alias("layer"),
        F.url_encode(F.regexp_replace("layer_name", r"([.]\d+(\.3h)?|_\d+(mb)?)$", "")).alias("column_layer"),
        F.url_encode("time_iso").alias("time"),
        *[F.format_string("%.4f", c).alias(c) for c in ("south", "west", "north", "east")])
    level = F.when(F.col("level_dim").isNotNull(), F.concat(F.lit("&"), "level_dim", F.lit("="), F.col("pressure_hpa")))
    point = F.concat(
        F.lit(f"{service_url}?service=WMS&version=1.3.0&request=GetFeatureInfo&layers="), "layer",
        F.lit("&query_layers="), "layer", F.lit("&crs=EPSG:4326&bbox="), F.concat_ws(",", "south", "west", "north", "east"),
        F.lit(f"&width={width}&height={height}&info_format=text/plain&time="), "time",
        F.lit("&i="), F.col("pix_i"), F.lit("&j="), F.col("pix_j"), F.coalesce(level, F.lit("")))

    def coverage(layer: str, form: str) -> Column:
        return F.concat(F.lit(f"{service_url}?service=WCS&version=2.0.1&request=GetCoverage&coverageId="), layer,
                        F.format_string("&subset=Lat(%s,%s)&subset=Long(%s,%s)", "south", "north", "west", "east"),
                        F.lit("&subset=time(%22"), "time", F.lit(f"%22){form}"))

    def address(kind: str, url: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), url.alias("url"))

    raster = coverage("layer", f"&format=image/tiff&size=x({width}),y({height})")
    column = coverage("column_layer", f"&format=application/x-netcdf&subset=pressure({top},{bottom})")
    terrain = F.col("variable") == "GZ"
    wanted = F.array(address("point_value", point), F.when(terrain, address("raster", raster)),
                     F.when(~terrain & (F.col("pressure_hpa") == bottom), address("column", column)))
    return rows.select(F.inline(F.array_compact(wanted)))


def fetch_manifest(routed: DataFrame, plan: DataFrame, service_url: str = MAP_SERVICE_URL) -> DataFrame:
    """Distinct addresses a downloader must fetch, by kind.

    Observed files by (date, hour, WMO id); station forecasts by (date, hour,
    code); and what the planned gridded samples need (``planned_addresses``).
    """
    t = F.col("req_time")
    observed = F.format_string(OBSERVED_URL, F.date_format(t, "yyyy-MM-dd"), F.date_format(t, "HH"),
                               F.col("wmo_id").cast("string"))
    station = F.format_string(STATION_FORECAST_URL, F.date_format(t, "yyyyMMdd"), F.date_format(t, "HH"),
                              F.upper("station_code"))
    files_wanted = (routed.where(F.col("source").isin("observed", "station_forecast"))
                    .select(F.col("source").alias("kind"),
                            F.when(F.col("source") == "observed", observed).otherwise(station).alias("url")))
    return files_wanted.unionByName(planned_addresses(plan, service_url)).distinct()


# ---------------------------------------------------------------------------
# Forecast verification against observed soundings.


def observed_at_levels(levels: DataFrame, targets=STANDARD_LEVELS) -> DataFrame:
    """Observed temperature at each standard level, linear in ln p between the bracketing levels."""
    w = Window.partitionBy("file_path").orderBy(F.desc("pressure_hpa"), F.asc("level_ord"))
    tarr = F.array(*[F.lit(float(t)) for t in targets])
    staged = (levels.select("file_path", "wmo_id", "valid_time", "level_ord", "pressure_hpa", "temp_c")
              .withColumn("_p1", F.lead("pressure_hpa").over(w))
              .withColumn("_t1", F.lead("temp_c").over(w))
              .withColumn("_last", F.min("pressure_hpa").over(Window.partitionBy("file_path")))
              .where(F.col("_p1").isNotNull() & (F.col("_p1") < F.col("pressure_hpa"))))
    p0, p1 = F.col("pressure_hpa"), F.col("_p1")
    last = F.col("_last") == p1
    inside = F.filter(tarr, lambda x: (x <= p0) & ((x > p1) | last & (x == p1)))
    rows = staged.select("file_path", "wmo_id", "valid_time", "pressure_hpa", "temp_c", "_p1", "_t1", "_last",
                         F.explode(inside).alias("target_hpa"))
    frac = F.log(F.col("pressure_hpa") / F.col("target_hpa")) / F.log(F.col("pressure_hpa") / F.col("_p1"))
    return rows.select("file_path", "wmo_id", "valid_time", F.col("target_hpa").cast("int").alias("pressure_hpa"),
                       (F.col("temp_c") + frac * (F.col("_t1") - F.col("temp_c"))).alias("obs_temp_c"))


def forecast_verification(profiles: DataFrame, observed: DataFrame, stations: DataFrame) -> DataFrame:
    """Temperature bias, mean absolute and root-mean-square error per model and lead hour.

    Observed soundings are matched to forecasts through the first station carrying the file's WMO id, by its
    code and place (``profiles`` name their site as ``sampled_site`` does); both sides meet at standard levels.
    """
    cat = station_catalog(stations)
    by_wmo = first_station_by(cat, "wmo_id", "_wmo").select(F.col("_wmo").alias("wmo_id"),
                                                            sampled_site(F.col("code_upper"), "lat", "lon").alias("site_id"))
    obs = (observed_at_levels(observed).join(by_wmo, "wmo_id")
           .groupBy("site_id", "valid_time", "pressure_hpa").agg(F.avg("obs_temp_c").alias("obs_temp_c")))
    fc = profiles.select("site_id", "model", "init_time", "valid_time", "pressure_hpa", "temp_c")
    err = (fc.join(obs, ["site_id", "valid_time", "pressure_hpa"])
           .withColumn("lead_h", F.floor((F.unix_seconds("valid_time") - F.unix_seconds("init_time")) / 3600)
                       .cast("int"))
           .withColumn("_e", F.col("temp_c") - F.col("obs_temp_c")))
    return (err.groupBy("model", "lead_h")
            .agg(F.count("*").alias("pairs"), F.countDistinct("site_id", "valid_time").alias("soundings"),
                 F.avg("_e").alias("bias_c"), F.avg(F.abs("_e")).alias("mae_c"),
                 F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse_c")))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def run_load_soundings(spark, base_dir):
    requests, stations, uploads, observed, station_fx, samples = (
        read_table(spark, base_dir, name)
        for name in ("sounding_requests", "stations", "user_files", "obs_files", "fx_files", "model_samples"))
    # Every source is cut to the requests, so they are resolved once and kept in the shared checkpoint folder.
    checkpoint_root(spark)
    placed = request_plans.placed_requests(requests, stations, uploads).checkpoint()
    routed = placed.where(F.col("reason").isNull())
    samples = samples.withColumn("site_id", sampled_site(F.col("site_id"), "lat", "lon"))
    run = F.concat_ws("|", "site_id", "model")
    return load_soundings(
        routed, request_plans.rejections(placed),
        files.user_profiles(requested_only(uploads, routed, "user_file", F.col("file_path"),
                                           F.lit(NO_TIME).cast("timestamp"))),
        files.observed_levels(requested_only(observed, routed, "observed", *files.observed_path_parts())),
        files.forecast_levels(requested_only(station_fx, routed, "station_forecast", *files.forecast_path_parts())),
        forecast.forecast_profiles(requested_only(samples, routed, "gridded", run, F.col("init_time"))))


def run_fetch_manifest(spark, base_dir):
    routed = request_plans.routed_from(spark, base_dir)
    plan = catalog.sample_request_plan(catalog.materialized_layers(spark, base_dir), catalog.gridded_sites(routed))
    return fetch_manifest(routed, plan)


def run_forecast_verification(spark, base_dir):
    samples = read_table(spark, base_dir, "model_samples")
    samples = samples.withColumn("site_id", sampled_site(F.col("site_id"), "lat", "lon"))
    return forecast_verification(forecast.forecast_profiles(samples),
                                 files.observed_levels(read_table(spark, base_dir, "obs_files")),
                                 read_table(spark, base_dir, "stations"))
