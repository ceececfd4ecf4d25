"""Sounding requests: validation, location matching, domain check, model expansion and routing.

Each rule is a column expression evaluated on every request.  Stations are found through one table that is
keyed by WMO number, code and 0.1 degree cell, of which a request uses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import MODEL_DOMAINS, MODELS, REQUEST_HOURS
from sondekit.operators.diagnostics import fixed_text

# Request rules, in the order they are tested; the first broken one tags the request.
REQUEST_RULES = ("bad_kind", "bad_hour", "bad_model", "file_not_found", "bad_station_id", "no_location",
                 "obs_needs_station", "bad_date", "future_date", "forecast_expired")

STATION_ID_PATTERN = r"^[A-Za-z0-9]{3,5}$"
FORECAST_MAX_AGE_DAYS = 30
UNKNOWN_CODE = "UNKN"
UNKNOWN_WMO = 99999


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def location_mode() -> Column:
    """file, else station, else point (both coordinates), else none."""
    return (F.when(F.length(F.col("input_file")) > 0, F.lit("file"))
            .when(_nonempty(F.col("station_id")), F.lit("station"))
            .when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.lit("point"))
            .otherwise(F.lit("none")))


def kind_norm() -> Column:
    return F.lower(F.trim("kind"))


def model_norm() -> Column:
    return F.upper(F.trim("model"))


def request_date() -> Column:
    return F.try_to_timestamp(F.regexp_replace(F.trim("date"), "-", ""), F.lit("yyyyMMdd")).cast("date")


def validate(requests: DataFrame, user_files: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Adds ``mode`` and ``reject_reason`` (the first broken rule, NULL when valid).

    ``as_of`` defaults to each request's ``submitted_at``: a request is judged
    at the time it was made.
    """
    as_of = as_of if as_of is not None else F.col("submitted_at")
    known = user_files.select(F.col("file_path").alias("_known_path")).distinct()
    req = (requests.withColumn("mode", location_mode())
           # Most requests name no file; a key of their own keeps them from meeting in one task.
           .join(known, F.coalesce("input_file", F.concat(F.lit("\0"), "request_id")) == F.col("_known_path"), "left"))
    as_of_date = F.to_date(as_of)
    kind = kind_norm()
    reason = (F.when(~F.coalesce(kind.isin("obs", "fx"), F.lit(False)), "bad_kind")
              .when(~F.coalesce(F.col("hour").isin(*REQUEST_HOURS), F.lit(False)), "bad_hour")
              .when(~F.coalesce(model_norm().isin(*MODELS, "ALL"), F.lit(False)), "bad_model")
              .when((F.col("mode") == "file") & F.col("_known_path").isNull(), "file_not_found")
              .when((F.col("mode") == "station") & ~F.trim("station_id").rlike(STATION_ID_PATTERN), "bad_station_id")
              .when(F.col("mode") == "none", "no_location")
              .when((kind == "obs") & (F.col("mode") == "point"), "obs_needs_station")
              .when(request_date().isNull(), "bad_date")
              .when(request_date() > as_of_date, "future_date")
              .when((kind == "fx") & (request_date() < F.date_sub(as_of_date, FORECAST_MAX_AGE_DAYS)),
                    "forecast_expired"))
    return req.withColumn("reject_reason", reason).drop("_known_path")


# What a station can be looked up by, in the order of ``station_lookup``'s keys.
LOOKUPS = ("wmo", "code", "cell")


def _lookup_key(kind: str, *parts: Column) -> Column:
    """Key text of one kind of lookup; NULL if any part is."""
    return F.concat(F.lit(kind), *(F.concat(F.lit(" "), part.cast("string")) for part in parts))


def id_key(station_id: Column) -> Column:
    """Lookup key of a station id: a WMO number when all digits, else a code in any case."""
    digits = station_id.rlike(r"^[0-9]+$")
    return (F.when(digits, _lookup_key("wmo", station_id.try_cast("long")))
            .when(F.length(station_id) > 0, _lookup_key("code", F.upper(station_id))))


def cell_key(lat: Column, lon: Column) -> Column:
    """Lookup key of the 0.1 degree cell of a point (coordinates times 10, rounded half to even)."""
    return _lookup_key("cell", F.rint(lat * 10).cast("long"), F.rint(lon * 10).cast("long"))


def station_lookup(catalog: DataFrame) -> DataFrame:
    """The first station by file line for every WMO number, code and 0.1 degree cell: ``_key`` and ``stn_`` columns.

    ``stn_shares_code`` says whether another station has the same code."""
    catalog = catalog.withColumn("shares_code", F.count("*").over(Window.partitionBy("code_upper")) > 1)
    keys = F.array_compact(F.array(_lookup_key("wmo", F.col("wmo_id")), _lookup_key("code", F.col("code_upper")),
                                   _lookup_key("cell", F.col("cell_lat"), F.col("cell_lon"))))
    station = F.struct(*catalog.columns)
    return (catalog.select(F.explode(keys).alias("_key"), station.alias("_s"))
            .groupBy("_key").agg(F.min_by("_s", "_s.line_no").alias("_s"))
            .select("_key", *(F.col(f"_s.{c}").alias(f"stn_{c}") for c in catalog.columns)))


def match_station(requests: DataFrame, catalog: DataFrame, key: Column) -> DataFrame:
    """Each request with the ``stn_`` columns of the station its key finds, and ``match_type``: the kind of key, or 'none'."""
    found = F.when(F.col("stn_line_no").isNotNull(), F.substring_index("_wanted", " ", 1)).otherwise("none")
    # Requests without a key get one of their own, which keeps them from meeting in one task.
    wanted = F.coalesce(key, F.concat(F.lit("- "), F.col("request_id")))
    return (requests.withColumn("_wanted", wanted).join(station_lookup(catalog), F.col("_wanted") == F.col("_key"), "left")
            .withColumn("match_type", found).drop("_wanted", "_key"))


def match_by_id(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """First station by WMO number (all-digit ids) or by code, ignoring case."""
    return match_station(requests, catalog, id_key(F.trim("station_id")))


def match_by_point(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """First station (by file line) in the request's 0.1 degree cell."""
    return match_station(requests, catalog, cell_key(F.col("lat"), F.col("lon")))


def domain_box(model: Column, lat: Column, lon: Column) -> Column:
    """True when the point lies in the model's box, edges included; NULL for an unknown model."""
    expr = None
    for name, (la0, la1, lo0, lo1) in MODEL_DOMAINS.items():
        inside = lat.between(la0, la1) & lon.between(lo0, lo1)
        expr = (F.when(model == name, inside) if expr is None else expr.when(model == name, inside))
    return expr


def requested_models() -> Column:
    """The models a valid request asks for: all three for ALL, one otherwise; none for obs or an invalid request."""
    m = model_norm()
    return (F.when((kind_norm() == "obs") | F.col("reject_reason").isNotNull(), F.array(F.lit(None).cast("string")))
            .when(m == "ALL", F.array(*[F.lit(x) for x in MODELS]))
            .otherwise(F.array(m)))


def resolve(checked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Location of each valid request: a station, an unmatched point label, or a user file.

    A request has one location, hence one key, so a single join finds its station.
    """
    mode, valid = F.col("mode"), F.col("reject_reason").isNull()
    key = (F.when(valid & (mode == "station"), id_key(F.trim("station_id")))
           .when(valid & (mode == "point"), cell_key(F.col("lat"), F.col("lon"))))
    both = match_station(checked, catalog, key)
    match_type = (F.when((mode == "point") & (F.col("match_type") == "none"), "point").when(mode == "file", "file")
                  .when(mode.isin("station", "point"), F.col("match_type")))
    matched = F.col("stn_line_no").isNotNull()
    point_unmatched = (F.col("mode") == "point") & ~matched
    is_file = F.col("mode") == "file"
    label = F.format_string("Point %sN, %sE", fixed_text("lat", 2), fixed_text("lon", 2))
    out = both.select(
        *checked.columns, match_type.alias("match_type"),
        F.col("stn_station_ord").alias("station_ord"),
        F.when(matched, F.col("stn_iata_code")).when(point_unmatched, UNKNOWN_CODE).when(is_file, "FILE").alias("code"),
        F.when(matched, F.col("stn_wmo_id")).when(point_unmatched, F.lit(UNKNOWN_WMO)).when(is_file, F.lit(0))
        .cast("int").alias("wmo_id"),
        F.when(matched, F.col("stn_name")).when(point_unmatched, label).when(is_file, "User file").alias("name"),
        F.when(matched, F.col("stn_lat")).when(point_unmatched, F.col("lat")).when(is_file, F.lit(0.0))
        .alias("res_lat"),
        F.when(matched, F.col("stn_lon")).when(point_unmatched, F.col("lon")).when(is_file, F.lit(0.0))
        .alias("res_lon"),
        F.when(matched, F.col("stn_elev_m")).when(point_unmatched | is_file, F.lit(0)).cast("int").alias("elev_m"),
        F.col("stn_code_upper").alias("station_code"), F.col("stn_shares_code").alias("shares_code"))
    located = F.col("res_lat").isNotNull() & F.col("res_lon").isNotNull()
    in_all = F.aggregate(requested_models(), F.lit(True),
                         lambda acc, m: acc & F.coalesce(domain_box(m, F.col("res_lat"), F.col("res_lon")), F.lit(False)))
    in_domain = F.when((kind_norm() == "fx") & ~is_file & located, in_all)
    return out.withColumn("in_domain", in_domain)


def expand_models(checked: DataFrame) -> DataFrame:
    """One row per requested model (model NULL for observations and invalid requests)."""
    return checked.withColumn("req_model", F.explode(requested_models()))


def route(expanded_resolved: DataFrame) -> DataFrame:
    """Source serving each (request, model): user_file, observed, station_forecast, gridded or rejected."""
    m = F.col("req_model")
    in_box = F.coalesce(domain_box(m, F.col("res_lat"), F.col("res_lon")), F.lit(False))
    station_found = (F.col("match_type") != "none") & F.coalesce(F.col("code") != UNKNOWN_CODE, F.lit(True))
    obs_ok = F.col("wmo_id").isNotNull() & (F.col("wmo_id") != UNKNOWN_WMO)
    src = (F.when(F.col("reject_reason").isNotNull(), "rejected")
           .when(F.col("mode") == "file", "user_file")
           .when((F.col("mode") == "station") & (F.col("match_type") == "none"), "rejected")
           .when(kind_norm() == "obs", F.when(obs_ok, "observed").otherwise("rejected"))
           .when((m == "RDPS") & station_found & F.col("station_ord").isNotNull(), "station_forecast")
           .when(in_box, "gridded")
           .otherwise("rejected"))
    return expanded_resolved.withColumn("source", src).withColumn("model_in_domain", in_box)
