"""Service catalogs: layers, time axes, layer choice and naming, and the point-sample work list.

Catalog rows are small (a few thousand layers per document), so joins
against them are broadcasts, behind a size check; the work list grows only with the number of
sites, and it is produced by joins against those small dimensions, never by
pairing sites with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import (CANVAS_PX, DEFAULT_BOX_HALF_DEG, LAYER_VARIABLES, LEVEL_VARIABLES, MODELS,
                                REQUIRED_LAYER_VARIABLES, SAMPLE_BOX_HALF_DEG, STANDARD_LEVELS, STEP_H,
                                TERRAIN_LAYERS, WINDOW_H)
from sondekit.plans import requests as request_plans
from sondekit.sources import catalogs
from sondekit.session import checkpoint_root
from sondekit.sources.tables import read_table

# Name fragments of layers that are not on pressure levels.
NON_ISOBARIC_FRAGMENTS = ("weon", "2m", "surface", "contour", "geml")

# Name tokens of sounding variables and the variable each stands for.
VARIABLE_TOKENS = (("TT", "T"), ("ES", "DEPR"), ("WSPD", "WSPD"), ("WDIR", "WDIR"), ("WD", "WDIR"), ("GZ", "GZ"))

# Level sample variables of the work list, and the catalog variable that serves each.
PLAN_VARIABLES = dict(zip(LEVEL_VARIABLES, REQUIRED_LAYER_VARIABLES))

# Catalogs are fresh for a day, point values for an hour.
CATALOG_TTL_H = 24
VALUE_TTL_H = 1

GDPS_TIMESTEP_BAND = (100, 400)

# ISO-8601 duration with days, hours, minutes and seconds.
DURATION_PATTERN = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$"


def name_tokens(name: Column) -> Column:
    """Upper-cased tokens of a layer name split on '.' and '_'."""
    return F.split(F.upper(name), r"[._]")


# ---------------------------------------------------------------------------
# Layers.


def isobaric_layers(layers: DataFrame) -> DataFrame:
    """Pressure-level layers: no surface, height or contour fragments, and a level suffix."""
    low = F.lower(F.col("name"))
    excluded = F.lit(False)
    for frag in NON_ISOBARIC_FRAGMENTS:
        excluded = excluded | low.contains(frag)
    excluded = excluded | low.rlike(r"_\d+m$")
    has_level = low.rlike(r"_\d+mb$") | low.rlike(r"\.\d+$")
    return layers.where(~excluded & has_level)


def variable_layers(isobaric: DataFrame) -> DataFrame:
    """Each isobaric layer with the model and every sounding variable its name carries."""
    tokens = name_tokens(F.col("name"))
    model = F.get(F.filter(tokens, lambda t: t.isin(*MODELS)), 0)
    candidates = F.array(*[F.struct(F.lit(tok).alias("tok"), F.lit(var).alias("var")) for tok, var in VARIABLE_TOKENS])
    variables = F.array_distinct(F.transform(F.filter(candidates, lambda c: F.array_contains(tokens, c["tok"])),
                                             lambda c: c["var"]))
    return (isobaric.select("catalog_id", "layer_ord", "name", "dims", model.alias("model"),
                            F.explode(variables).alias("variable"))
            .where(F.col("model").isNotNull()))


def choose_layers(matched: DataFrame) -> DataFrame:
    """First layer (document order) per catalog, model and variable, and the required variables missing."""
    chosen = (matched.groupBy("catalog_id", "model", "variable")
              .agg(F.min_by(F.struct("name", "layer_ord", "dims"), F.col("layer_ord")).alias("_c")))
    present = F.collect_set("variable").over(Window.partitionBy("catalog_id", "model"))
    required = F.array(*[F.lit(v) for v in REQUIRED_LAYER_VARIABLES])
    return (chosen.withColumn("_present", present)
            .select("catalog_id", "model", "variable", F.col("_c.name").alias("layer_name"),
                    F.col("_c.layer_ord").alias("layer_ord"), F.col("_c.dims").alias("dims"),
                    F.filter(required, lambda v: ~F.array_contains(F.col("_present"), v)).alias("missing_required")))


def level_layer_names(choice: DataFrame, levels=STANDARD_LEVELS) -> DataFrame:
    """Layer name and level dimension for each chosen variable at each standard level.

    Rules, first match wins: an ``elevation`` or ``pressure`` dimension keeps
    the name and passes the level there; a ``.<digits>`` suffix takes the
    level (GDPS adds ``.3h`` at 100 to 400 hPa); a ``_<digits>`` or
    ``_<digits>mb`` suffix becomes ``_<p>mb``; otherwise ``_<p>mb`` is appended.
    """
    rows = choice.select("catalog_id", "model", "variable", "layer_name", "dims",
                         F.explode(F.array(*[F.lit(int(p)) for p in levels])).alias("pressure_hpa"))
    name, p = F.col("layer_name"), F.col("pressure_hpa").cast("string")
    has_elev = F.map_contains_key(F.col("dims"), "elevation")
    has_pres = F.map_contains_key(F.col("dims"), "pressure")
    dot = name.rlike(r"\.\d+$")
    under = name.rlike(r"_\d+(mb)?$")
    low, high = GDPS_TIMESTEP_BAND
    gdps_step = (F.col("model") == "GDPS") & F.col("pressure_hpa").between(low, high)
    dotted = F.concat(F.regexp_replace(name, r"\.\d+$", "."), p, F.when(gdps_step, F.lit(".3h")).otherwise(F.lit("")))
    layer = (F.when(has_elev | has_pres, name)
             .when(dot, dotted)
             .when(under, F.concat(F.regexp_replace(name, r"_\d+(mb)?$", "_"), p, F.lit("mb")))
             .otherwise(F.concat(name, F.lit("_"), p, F.lit("mb"))))
    level_dim = F.when(has_elev, F.lit("elevation")).when(has_pres, F.lit("pressure"))
    base = F.regexp_replace(name, r"([.]\d+|_\d+(mb)?)$", "")
    return rows.select("catalog_id", "model", "variable", "pressure_hpa", layer.alias("layer_name"),
                       level_dim.alias("level_dim"), base.alias("base_name"))


# ---------------------------------------------------------------------------
# Time axes.


def _duration_part(step: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(step, DURATION_PATTERN, group).try_cast("int"), F.lit(0))


def expand_time_token(token: Column) -> Column:
    """Instants of one time token: ``start/end/step`` with both ends included, or a single instant.

    A non-positive step, an end before the start or an unparseable token
    gives an empty array.  Instants without an offset are UTC (the session
    zone); offsets and ``Z`` are converted.
    """
    text = F.replace(F.trim(token), F.lit("T:"), F.lit("T00:"))
    parts = F.split(text, "/")
    start = F.try_to_timestamp(F.get(parts, 0))
    end = F.try_to_timestamp(F.get(parts, 1))
    step = F.get(parts, 2)
    days, hours, mins, secs = (_duration_part(step, i) for i in (1, 2, 3, 4))
    step_s = days.cast("long") * 86400 + hours.cast("long") * 3600 + mins.cast("long") * 60 + secs.cast("long")
    good_range = (step.rlike(DURATION_PATTERN) & (step_s > 0) & start.isNotNull() & end.isNotNull() & (end >= start))
    rng = F.sequence(start, end, F.make_dt_interval(days, hours, mins, secs.cast("decimal(18,6)")))
    single = F.try_to_timestamp(text)
    empty = F.array().cast("array<timestamp>")
    return (F.when(F.size(parts) == 3, F.when(good_range, rng).otherwise(empty))
            .when(single.isNotNull(), F.array(single))
            .otherwise(empty))


def _instants(dims: Column) -> Column:
    """All instants of a layer's ``time`` dimension in one array; empty without one."""
    tokens = F.coalesce(F.try_element_at(dims, F.lit("time")), F.array().cast("array<string>"))
    return F.flatten(F.transform(tokens, expand_time_token))


def expand_time_extents(layers: DataFrame, keys=("catalog_id", "layer_ord")) -> DataFrame:
    """Every instant of each layer's ``time`` dimension, numbered in token then step order.

    The instants of a layer are built as one array and numbered with
    ``posexplode``, so no window or shuffle is needed.
    """
    return (layers.select(*keys, F.posexplode(_instants(F.col("dims"))).alias("time_ord", "valid_time"))
            .select(*keys, F.col("time_ord").cast("int").alias("time_ord"), "valid_time"))


def _layers_by_model(layers: DataFrame, models) -> DataFrame:
    """Each layer once per model; ``_hit`` where it can give the model's times."""
    hit = F.array_contains(name_tokens(F.col("name")), F.col("model")) & F.col("name").contains("PRES_")
    return (layers.select("catalog_id", "layer_ord", "name", "dims",
                          F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
            .withColumn("_hit", F.coalesce(hit, F.lit(False))))


def time_axis_layers(layers: DataFrame, models=MODELS) -> DataFrame:
    """Per catalog and model, the first layer whose name has the model as a token and contains ``PRES_``."""
    return (_layers_by_model(layers, models).where("_hit").groupBy("catalog_id", "model")
            .agg(F.min_by(F.struct("layer_ord", "dims"), F.col("layer_ord")).alias("_l"))
            .select("catalog_id", "model", F.col("_l.layer_ord").alias("layer_ord"), F.col("_l.dims").alias("dims")))


def model_time_axis(layers: DataFrame, models=MODELS) -> DataFrame:
    """The forecast times each catalog offers per model, with their position."""
    return expand_time_extents(time_axis_layers(layers, models), keys=("catalog_id", "model"))


def time_axis_errors(layers: DataFrame, models=MODELS) -> DataFrame:
    """Catalog and model pairs without a pressure layer, or whose layer offers no time."""
    first = (_layers_by_model(layers, models).groupBy("catalog_id", "model")
             .agg(F.min_by(F.struct("layer_ord", "dims"), F.when(F.col("_hit"), F.col("layer_ord"))).alias("_l")))
    reason = (F.when(F.col("_l").isNull(), F.lit("no pressure-level layer for model"))
              .when(F.size(_instants(F.col("_l.dims"))) == 0, F.lit("no time dimension")))
    return first.select("catalog_id", "model", reason.alias("error")).where(F.col("error").isNotNull())


def select_valid_times(axis: DataFrame, window_h: int = WINDOW_H, step_h: int = STEP_H) -> DataFrame:
    """From the first offered time t0, keep t0, t0 + step, ..., t0 + window that are offered, each once."""
    if window_h < 0 or step_h <= 0:
        raise ValueError("window_h must be >= 0 and step_h > 0")
    first = F.max(F.when(F.col("time_ord") == 0, F.col("valid_time"))).over(Window.partitionBy("catalog_id", "model"))
    lead_s = F.unix_seconds("valid_time") - F.unix_seconds("_t0")
    on_stride = (lead_s >= 0) & (lead_s <= window_h * 3600) & (lead_s % (step_h * 3600) == 0)
    return (axis.withColumn("_t0", first).where(on_stride)
            .select("catalog_id", "model", "valid_time").distinct())


# ---------------------------------------------------------------------------
# Freshness of landed catalogs and responses.


def _with_as_of(df: DataFrame, as_of, landed: DataFrame) -> DataFrame:
    """Adds ``_as_of``: the given instant, or the latest ``fetched_at`` of ``landed`` when none is given.

    The latest instant is a one-row aggregate joined on a constant key, which
    plans as a broadcast hash join rather than a driver round trip.
    """
    if as_of is not None:
        return df.withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    latest = landed.agg(F.max("fetched_at").alias("_as_of")).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one").drop("_one")


def catalog_freshness(layers: DataFrame, landed: DataFrame, as_of=None, ttl_h: int = CATALOG_TTL_H,
                      models=MODELS) -> DataFrame:
    """Per model, the newest parsed catalog fetched at or before ``as_of``; fresh within ``ttl_h`` hours.

    ``as_of`` defaults to the latest fetch of all ``landed`` catalogs, whether it parses or not, so a newest
    catalog that was cut off does not make an old one look fresh."""
    per_catalog = (layers.select("catalog_id", "fetched_at", F.explode(
        F.filter(name_tokens(F.col("name")), lambda t: t.isin(*models))).alias("model")).distinct())
    staged = _with_as_of(per_catalog, as_of, landed)
    newest = (staged.where(F.col("fetched_at") <= F.col("_as_of"))
              .groupBy("model").agg(F.max_by(F.struct("catalog_id", "fetched_at", "_as_of"),
                                             F.struct("fetched_at", "catalog_id")).alias("_c"))
              .select("model", "_c.*"))
    spark = layers.sparkSession
    all_models = spark.createDataFrame([(m,) for m in models], "model string")
    age_us = F.unix_micros("_as_of") - F.unix_micros("fetched_at")
    status = (F.when(F.col("catalog_id").isNotNull() & (age_us <= F.lit(ttl_h * 3_600_000_000)), F.lit("fresh"))
              .otherwise("pending"))
    return (all_models.join(newest, "model", "left")
            .select("model", "catalog_id", "fetched_at", status.alias("status")))


def newest_catalog_per_model(layers: DataFrame, models=MODELS) -> DataFrame:
    """Per model, the newest parsed catalog that offers a time axis for it (the catalog a plan uses)."""
    axis = time_axis_layers(layers, models).select("catalog_id", "model")
    fetched = layers.select("catalog_id", "fetched_at").distinct()
    return (axis.join(fetched, "catalog_id").groupBy("model")
            .agg(F.max_by("catalog_id", F.struct("fetched_at", "catalog_id")).alias("catalog_id")))


# ---------------------------------------------------------------------------
# The point-sample work list.


def gridded_sites(routed: DataFrame) -> DataFrame:
    """One (site, model, point) per site and model of valid forecast requests served from gridded models.

    Point sites share an id at 0.01 degree, so several requests may carry
    slightly different coordinates; the request with the smallest id gives
    the point, so the work list does not depend on row order.
    """
    point = F.min_by(F.struct(F.col("res_lat").alias("lat"), F.col("res_lon").alias("lon")), F.col("request_id"))
    return (routed.where(F.col("source") == "gridded")
            .groupBy("site_id", F.col("req_model").alias("model")).agg(point.alias("_p"))
            .select("site_id", "model", "_p.lat", "_p.lon"))


def _box(model: Column, lat: Column, lon: Column) -> list[Column]:
    half = F.lit(DEFAULT_BOX_HALF_DEG)
    for name, h in reversed(list(SAMPLE_BOX_HALF_DEG.items())):
        half = F.when(model == name, F.lit(h)).otherwise(half)
    w, h_px = CANVAS_PX
    south, west, north, east = lat - half, lon - half, lat + half, lon + half
    pix_i = F.rint((lon - west) / (east - west) * w).cast("int")
    pix_j = F.rint((lat - south) / (north - south) * h_px).cast("int")
    return [south.alias("south"), west.alias("west"), north.alias("north"), east.alias("east"),
            pix_i.alias("pix_i"), pix_j.alias("pix_j")]


def point_text(lat: Column, lon: Column, box: list[Column]) -> Column:
    """Point (4 decimals) and box of a request key, joined by '|' (the box's corners by ',')."""
    fmt = lambda c: F.format_string("%.4f", c)
    return F.concat_ws("|", fmt(lat), fmt(lon), F.concat_ws(",", *[fmt(c) for c in box]))


def request_key(layer: Column, time_iso: Column, place: Column, level: Column) -> Column:
    """MD5 of layer, time, point and box (``point_text``) and, for a level passed as a dimension, the level."""
    return F.md5(F.concat_ws("|", layer, time_iso, place, level.cast("string")))


def sample_request_plan(layers: DataFrame, sites: DataFrame) -> DataFrame:
    """Every point-value request: per site, model and selected time, 11 levels × 4 variables plus terrain.

    The newest usable catalog per model gives the times and layer names.
    """
    spark = layers.sparkSession
    # One row per model, needed in several places: found once, it also prunes the layers before any join.
    found = newest_catalog_per_model(layers).collect()
    newest = F.broadcast(spark.createDataFrame(found, "model string, catalog_id string"))
    layers_newest = layers.where(F.col("catalog_id").isin([r["catalog_id"] for r in found]))
    times = select_valid_times(model_time_axis(layers_newest)).join(newest, ["catalog_id", "model"], "left_semi")
    choice = choose_layers(variable_layers(isobaric_layers(layers_newest))).join(newest, ["catalog_id", "model"],
                                                                                 "left_semi")
    var_map = F.broadcast(spark.createDataFrame(list(PLAN_VARIABLES.items()), "variable string, layer_variable string"))
    naming = (level_layer_names(choice).withColumnRenamed("variable", "layer_variable")
              .join(var_map, "layer_variable")
              .select("catalog_id", "model", "variable", F.col("pressure_hpa").cast("int").alias("pressure_hpa"),
                      "layer_name", "level_dim"))
    terrain = spark.createDataFrame([(m, "GZ", None, layer, None) for m, layer in TERRAIN_LAYERS.items()],
                                    "model string, variable string, pressure_hpa int, layer_name string, "
                                    "level_dim string")
    terrain = terrain.join(newest, "model").select("catalog_id", *terrain.columns)
    requests_per_time = naming.unionByName(terrain)
    # The box and point text depend on the site only, and the ISO time on the time only: they are
    # formatted once per site and once per time, before the joins multiply the rows.
    boxed = (sites.select("site_id", "model", "lat", "lon", *_box(F.col("model"), F.col("lat"), F.col("lon")))
             .withColumn("_point_text", point_text(F.col("lat"), F.col("lon"),
                                                   [F.col(c) for c in ("south", "west", "north", "east")])))
    timed = times.withColumn("time_iso", F.date_format("valid_time", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    # Each row becomes 45 requests, so the rows are spread first: by their present size they would share few tasks.
    # What they are joined with has 45 rows for each model.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    planned = (boxed.join(timed, "model").repartition(parts, "site_id", "valid_time")
               .join(F.broadcast(requests_per_time), ["catalog_id", "model"]))
    level_in_key = F.when(F.col("level_dim").isNotNull(), F.col("pressure_hpa"))
    key = request_key(F.col("layer_name"), F.col("time_iso"), F.col("_point_text"), level_in_key)
    return planned.select("site_id", "model", "catalog_id", "valid_time", "time_iso", "variable", "pressure_hpa",
                          "layer_name", "level_dim", "lat", "lon", "south", "west", "north", "east", "pix_i", "pix_j",
                          key.alias("request_key"))


# ---------------------------------------------------------------------------
# Point-value responses.


def point_values(responses: DataFrame) -> DataFrame:
    """The number in each successful response body.

    The first line with '=' and 'value' or 'band' (any case) whose text after
    the last '=' (spaces, then quotes, stripped) is a decimal number.
    """
    lines = F.transform(F.split(F.col("body"), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    def candidate(line: Column) -> Column:
        low = F.lower(line)
        tail = F.trim(F.regexp_replace(F.trim(F.substring_index(line, "=", -1)), r"""^['"]+|['"]+$""", ""))
        ok = line.contains("=") & (low.contains("value") | low.contains("band"))
        return F.when(ok & tail.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), tail.cast("double"))
    values = F.filter(F.transform(lines, candidate), lambda v: v.isNotNull())
    value = F.when(F.col("status") == 200, F.try_element_at(values, F.lit(1)))
    return responses.select("request_key", "fetched_at", "status", value.alias("value"))


def response_freshness(responses: DataFrame, as_of=None, ttl_h: int = VALUE_TTL_H) -> DataFrame:
    """Per request key: served from a fresh successful response, or still to fetch."""
    valued = _with_as_of(point_values(responses), as_of, responses)
    ok = (F.col("status") == 200) & (F.col("fetched_at") <= F.col("_as_of"))
    # Latest usable fetch; copies landed at the same instant resolve to the larger value, so the pick is stable.
    latest = F.max(F.when(ok, F.struct("fetched_at", "value")))
    per_key = valued.groupBy("request_key").agg(latest.alias("_l"), F.first("_as_of").alias("_as_of"))
    age_us = F.unix_micros("_as_of") - F.unix_micros(F.col("_l.fetched_at"))
    fresh = F.col("_l").isNotNull() & (age_us <= F.lit(ttl_h * 3_600_000_000))
    return per_key.select("request_key", F.col("_l.fetched_at").alias("latest_fetched_at"),
                          F.when(fresh, F.lit("fresh")).otherwise(F.lit("pending")).alias("state"),
                          F.when(fresh, F.col("_l.value")).alias("value"))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.

def parsed_from(spark, base_dir) -> DataFrame:
    return catalogs.parse_catalogs(read_table(spark, base_dir, "capabilities"))


def layers_from(spark, base_dir) -> DataFrame:
    return catalogs.layer_catalog(parsed_from(spark, base_dir))


def materialized_layers(spark, base_dir) -> DataFrame:
    """Parsed layers written once to the shared checkpoint folder.

    The work list reads the layers several times (time axes, layer choice,
    naming, size checks); checkpointing parses each document once and cuts
    the lineage back to the XML.
    """
    checkpoint_root(spark)
    return layers_from(spark, base_dir).checkpoint()


def run_layer_catalog_build(spark, base_dir):
    return layers_from(spark, base_dir).select("catalog_id", "layer_ord", "name", "dims")


def run_isobaric_layers(spark, base_dir):
    return isobaric_layers(layers_from(spark, base_dir)).select("catalog_id", "layer_ord", "name")


def run_variable_layer_match(spark, base_dir):
    return (variable_layers(isobaric_layers(layers_from(spark, base_dir)))
            .select("catalog_id", "layer_ord", "name", "model", "variable"))


def run_layer_choice(spark, base_dir):
    return (choose_layers(variable_layers(isobaric_layers(layers_from(spark, base_dir))))
            .select("catalog_id", "model", "variable", "layer_name", "missing_required"))


def run_model_time_axis(spark, base_dir):
    return model_time_axis(layers_from(spark, base_dir))


def run_time_extent_expansion(spark, base_dir):
    return expand_time_extents(layers_from(spark, base_dir))


def run_valid_time_selection(spark, base_dir):
    return select_valid_times(model_time_axis(layers_from(spark, base_dir)))


def run_level_layer_naming(spark, base_dir):
    return level_layer_names(choose_layers(variable_layers(isobaric_layers(layers_from(spark, base_dir)))))


def run_catalog_freshness(spark, base_dir):
    return catalog_freshness(layers_from(spark, base_dir), read_table(spark, base_dir, "capabilities"))


def run_sample_request_plan(spark, base_dir):
    return sample_request_plan(materialized_layers(spark, base_dir),
                               gridded_sites(request_plans.routed_from(spark, base_dir)))


def run_request_cache_keys(spark, base_dir):
    return (run_sample_request_plan(spark, base_dir)
            .select("site_id", "model", "valid_time", "variable", "pressure_hpa", "layer_name", "request_key"))


def run_point_value_extraction(spark, base_dir):
    return point_values(read_table(spark, base_dir, "responses"))


def run_response_freshness(spark, base_dir):
    return response_freshness(read_table(spark, base_dir, "responses"))


def run_catalog_parse_errors(spark, base_dir):
    return catalogs.catalog_errors(parsed_from(spark, base_dir))


def run_time_axis_errors(spark, base_dir):
    return time_axis_errors(layers_from(spark, base_dir))
