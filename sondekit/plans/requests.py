"""Request jobs: validate, match, resolve, expand, route and list rejected requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondekit.constants import CANVAS_PX, MODELS, SAMPLE_BOX_HALF_DEG
from sondekit.operators import requests as rq
from sondekit.sources.stations import station_catalog
from sondekit.sources.tables import read_table


def validation(requests: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    return rq.validate(requests, user_files, as_of)


def request_validation(requests: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    """Location mode and first broken rule per request."""
    return validation(requests, user_files, as_of).select("request_id", "mode", "reject_reason")


def station_match_by_id(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Each request with a station id, matched to the first station by WMO number or code."""
    with_id = requests.where(F.col("station_id").isNotNull())
    return (rq.match_by_id(with_id, station_catalog(stations))
            .select("request_id", "match_type", F.col("stn_line_no").alias("line_no")))


def station_match_by_point(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Each request with both coordinates, matched to the first station of its 0.1 degree cell."""
    with_pt = requests.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return rq.match_by_point(with_pt, station_catalog(stations)).select("request_id", F.col("stn_line_no").alias("line_no"))


def resolved(requests: DataFrame, stations: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    valid = validation(requests, user_files, as_of).where(F.col("reject_reason").isNull())
    return rq.resolve(valid, station_catalog(stations))


def request_resolution(requests: DataFrame, stations: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    """Resolved location of each valid request, with the model-domain check for forecasts."""
    return resolved(requests, stations, user_files, as_of).select(
        "request_id", "match_type", "station_ord", "code", "wmo_id", "name",
        F.col("res_lat").alias("lat"), F.col("res_lon").alias("lon"), "elev_m", "in_domain")


def model_expansion(requests: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    """One row per valid request and model; ALL forecasts become three."""
    valid = validation(requests, user_files, as_of).where(F.col("reject_reason").isNull())
    return rq.expand_models(valid).select("request_id", F.col("req_model").alias("model"))


def routed(requests: DataFrame, stations: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    return rq.route(rq.expand_models(resolved(requests, stations, user_files, as_of)))


def request_routing(requests: DataFrame, stations: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    """The source that serves each expanded request."""
    return routed(requests, stations, user_files, as_of).select("request_id", F.col("req_model").alias("model"), "source")


def outcomes(requests: DataFrame, stations: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    """Every request, one row per model, with its location and source, and the ``reason`` if nothing serves it."""
    routed_all = rq.route(rq.expand_models(rq.resolve(validation(requests, user_files, as_of), station_catalog(stations))))
    unserved = (F.when((F.col("mode") == "station") & (F.col("match_type") == "none"), "station_not_found")
                .when(rq.kind_norm() == "fx", "outside_domain").otherwise("no_wmo_id"))
    return routed_all.withColumn("reason", F.coalesce("reject_reason", F.when(F.col("source") == "rejected", unserved)))


def rejections(outcome: DataFrame) -> DataFrame:
    """The first reason, in the order of the models, of every request that is not served in full."""
    model_rank = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("req_model")), F.lit(0))
    return (outcome.where(F.col("reason").isNotNull())
            .groupBy("request_id").agg(F.min_by("reason", model_rank).alias("reason")))


def rejected_requests(requests: DataFrame, stations: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    """Every request that cannot be served, with the first reason."""
    return rejections(outcomes(requests, stations, user_files, as_of))


def with_site_ids(res: DataFrame) -> DataFrame:
    """Adds ``site_id`` and ``site_prefix`` to resolved requests (see ``site_labels``)."""
    coord = F.format_string("%.2f,%.2f", F.bround("res_lat", 2), F.bround("res_lon", 2))
    site_id = (F.when(F.col("mode") == "file", F.col("input_file"))
               .when(F.col("station_code").isNotNull() & F.col("shares_code"),
                     F.concat_ws("#", F.col("station_code"), F.col("station_ord").cast("string")))
               .when(F.col("station_code").isNotNull(), F.col("station_code"))
               .when(F.col("res_lat").isNull(), F.upper(F.trim("station_id")))
               .otherwise(coord))
    strip = lambda c: F.translate(F.format_string("%.1f", F.bround(c, 1)), ".-", "")
    requested_id = F.when(F.length(F.trim("station_id")) > 0, F.trim("station_id"))
    prefix = F.coalesce(requested_id, F.when(F.length("code") > 0, F.col("code")),
                        F.when(F.col("res_lat").isNotNull() & F.col("res_lon").isNotNull(),
                               F.concat(strip("res_lat"), strip("res_lon"))), F.lit("site"))
    return res.withColumn("site_id", site_id).withColumn("site_prefix", prefix)


def site_labels(requests: DataFrame, stations: DataFrame, user_files: DataFrame, as_of=None) -> DataFrame:
    """A unique site id and the file-name site prefix of each resolved request.

    site_id is the station code, the signed coordinates of an unmatched
    point, or the file path; a code shared by several stations gets the
    station's file ordinal appended.  site_prefix follows the original
    file-name rule: requested id, else code, else both coordinates to one
    decimal without '.' or '-', else 'site'.
    """
    res = with_site_ids(resolved(requests, stations, user_files, as_of))
    return res.select("request_id", "site_id", "site_prefix", "match_type", "code")


def request_time(date_col: str = "date", hour_col: str = "hour") -> Column:
    """The requested date and hour as a UTC timestamp."""
    text = F.concat(F.regexp_replace(F.trim(date_col), "-", ""), F.lpad(F.trim(hour_col), 2, "0"))
    return F.try_to_timestamp(text, F.lit("yyyyMMddHH"))


def placed_requests(requests: DataFrame, stations: DataFrame, user_files: DataFrame) -> DataFrame:
    """The ``outcomes`` with site id and requested time."""
    return with_site_ids(outcomes(requests, stations, user_files)).withColumn("req_time", request_time())


def routed_requests(requests: DataFrame, stations: DataFrame, user_files: DataFrame) -> DataFrame:
    """Valid requests, one row per model, with location, site id, source and requested time."""
    return placed_requests(requests, stations, user_files).where(F.col("reject_reason").isNull())


def sample_box_pixels(requests: DataFrame) -> DataFrame:
    """Sample box around each valid point request and the point's pixel on the canvas."""
    m = rq.model_norm()
    half = None
    for name, h in SAMPLE_BOX_HALF_DEG.items():
        half = F.when(m == name, F.lit(h)) if half is None else half.when(m == name, F.lit(h))
    pts = requests.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & m.isin(*MODELS))
    w, h = CANVAS_PX
    out = pts.select("request_id", m.alias("model"), "lat", "lon", half.alias("_half"))
    out = out.select("request_id", "model", "lat", "lon",
                     (F.col("lat") - F.col("_half")).alias("south"), (F.col("lon") - F.col("_half")).alias("west"),
                     (F.col("lat") + F.col("_half")).alias("north"), (F.col("lon") + F.col("_half")).alias("east"))
    px = F.rint((F.col("lon") - F.col("west")) / (F.col("east") - F.col("west")) * w).cast("int")
    py = F.rint((F.col("lat") - F.col("south")) / (F.col("north") - F.col("south")) * h).cast("int")
    return out.select("request_id", "model", "south", "west", "north", "east", px.alias("pix_x"), py.alias("pix_y"))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def _tables(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def routed_from(spark, base_dir) -> DataFrame:
    return routed_requests(*_tables(spark, base_dir, "sounding_requests", "stations", "user_files"))


def run_request_validation(spark, base_dir):
    r, uf = _tables(spark, base_dir, "sounding_requests", "user_files")
    return request_validation(r, uf)


def run_request_resolution(spark, base_dir):
    r, st, uf = _tables(spark, base_dir, "sounding_requests", "stations", "user_files")
    return request_resolution(r, st, uf)


def run_station_match_by_id(spark, base_dir):
    r, st = _tables(spark, base_dir, "sounding_requests", "stations")
    return station_match_by_id(r, st)


def run_station_match_by_point(spark, base_dir):
    r, st = _tables(spark, base_dir, "sounding_requests", "stations")
    return station_match_by_point(r, st)


def run_model_expansion(spark, base_dir):
    r, uf = _tables(spark, base_dir, "sounding_requests", "user_files")
    return model_expansion(r, uf)


def run_request_routing(spark, base_dir):
    r, st, uf = _tables(spark, base_dir, "sounding_requests", "stations", "user_files")
    return request_routing(r, st, uf)


def run_rejected_requests(spark, base_dir):
    r, st, uf = _tables(spark, base_dir, "sounding_requests", "stations", "user_files")
    return rejected_requests(r, st, uf)


def run_site_labels(spark, base_dir):
    r, st, uf = _tables(spark, base_dir, "sounding_requests", "stations", "user_files")
    return site_labels(r, st, uf)


def run_sample_box_pixels(spark, base_dir):
    (r,) = _tables(spark, base_dir, "sounding_requests")
    return sample_box_pixels(r)


def run_station_catalog_load(spark, base_dir):
    (st,) = _tables(spark, base_dir, "stations")
    return station_catalog(st)
