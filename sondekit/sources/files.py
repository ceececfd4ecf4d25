"""Landed sounding files: observed CSVs, long station-forecast CSVs and uploaded wide profiles.

Each landed table holds one row per landing of a file, with the whole file
in ``content``.  Parsing stays in the JVM: the content is split into lines
with ``posexplode``, cells are split on commas and columns are found by
their header names, so a file never passes through Python.  Only the latest
landing of a path counts; that choice is a partial aggregate before the
shuffle, so copies of a path collapse on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondekit.constants import KNOT_KMH, MS_KMH, STATION_FORECAST_HOURS
from sondekit.functions.numeric import parse_decimal
from sondekit.sources.landed import latest_landing

# Header names of observed sounding files, mapped to profile columns.
OBSERVED_HEADER = {
    "pressure_hPa": "pressure_hpa",
    "geopotential height_m": "height_m",
    "temperature_C": "temp_c",
    "dew point temperature_C": "dewpoint_c",
    "relative humidity_%": "rh_pct",
    "wind direction_degree": "wind_dir_deg",
    "wind speed_m/s": "wind_speed_ms",
}
OBSERVED_REQUIRED = ("pressure_hpa", "temp_c", "dewpoint_c", "rh_pct")
OBSERVED_PATH = r"^uw/(\d{4}-\d{2}-\d{2})/(\d{2})/(\d+)\.csv$"

OBSERVED_COLUMNS = ("file_path", "wmo_id", "valid_time", "level_ord", "pressure_hpa", "height_m", "temp_c",
                    "dewpoint_c", "rh_pct", "wind_dir_deg", "wind_speed_ms", "wind_speed_kmh", "landed_at")

# Long station-forecast files: the four columns named on line 2, and the path layout.
FORECAST_FIELDS = ("Variable", "Level", "Fcst_Hr", "Value")
FORECAST_PATH = r"^datamart/(\d{8})/(\d{2})/ProgTephi_\d{2}_([A-Za-z0-9]+)\.csv$"
FORECAST_VARIABLES = ("TT", "ES", "UV", "WD", "GZ")
FORECAST_LEVEL_BAND = (100.0, 1015.0)

FORECAST_COLUMNS = ("file_path", "station_code", "init_time", "forecast_hour", "valid_time", "pressure_hpa",
                    "temp_c", "dewpoint_c", "wind_dir_deg", "wind_speed_kmh", "height_m")

# Uploaded wide profiles: required header names and the columns they feed.
USER_REQUIRED = {
    "pressure_hPa": "pressure_hpa",
    "temperature_C": "temp_c",
    "dew point temperature_C": "dewpoint_c",
    "wind direction_degree": "wind_dir_deg",
    "wind speed_kmh": "wind_speed_kmh",
    "geopotential height_dm": "height_m",
}
USER_HOUR = "forecast_hour"
USER_COLUMNS = ("file_path", "level_ord", "forecast_hour", "pressure_hpa", "temp_c", "dewpoint_c", "wind_dir_deg",
                "wind_speed_kmh", "height_m")

BOM = "﻿"


def _lines(content: str = "content") -> Column:
    return F.split(F.col(content), "\r?\n")


def _header(line: Column, strip_bom: bool = False) -> Column:
    """Header names of a CSV line, trimmed (and without a leading byte-order mark)."""
    text = F.regexp_replace(line, "^" + BOM, "") if strip_bom else line
    return F.transform(F.split(text, ",", -1), lambda h: F.trim(h))


def _cell(cells: Column, header: Column, name: str) -> Column:
    """The cell under a header name; NULL when the header lacks it or the line is short."""
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def _data_lines(files: DataFrame, header_line: int, first_data_line: int, keep: list[str],
                strip_bom: bool = False) -> DataFrame:
    """One row per non-empty data line: ``line_pos`` (0-based line number), ``cells`` and ``header``."""
    # Split once and read the header once per file, below the explode, so neither is recomputed per line.
    split = files.select(*keep, _lines().alias("_lines"))
    split = split.select(*keep, "_lines", _header(F.get(F.col("_lines"), header_line), strip_bom).alias("header"))
    staged = split.select(*keep, "header", F.posexplode("_lines").alias("line_pos", "line"))
    return (staged.where((F.col("line_pos") >= first_data_line) & (F.length(F.trim("line")) > 0))
            .withColumn("cells", F.split(F.col("line"), ",", -1)))


# ---------------------------------------------------------------------------
# Observed soundings.


def observed_path_parts() -> tuple[Column, Column]:
    """WMO id and valid time in an observed file's path."""
    date, hour, wmo_id = (F.regexp_extract("file_path", OBSERVED_PATH, i) for i in (1, 2, 3))
    return wmo_id.try_cast("int"), F.try_to_timestamp(F.concat_ws(" ", date, hour), F.lit("yyyy-MM-dd HH"))


def observed_lines(obs_files: DataFrame) -> DataFrame:
    """Typed cells of every data line of the latest landing of each observed file (nothing dropped)."""
    latest = latest_landing(obs_files)
    lines = _data_lines(latest, 0, 1, ["file_path", "landed_at"])
    typed = [parse_decimal(_cell(F.col("cells"), F.col("header"), name)).alias(col)
             for name, col in OBSERVED_HEADER.items()]
    wmo_id, valid_time = observed_path_parts()
    return lines.select(
        "file_path", wmo_id.alias("wmo_id"), valid_time.alias("valid_time"),
        F.col("line_pos").cast("long").alias("level_ord"),
        *typed, "landed_at")


def observed_levels(obs_files: DataFrame) -> DataFrame:
    """Clean observed levels: rows need pressure, temperature, dew point and humidity; wind may be NULL."""
    lines = observed_lines(obs_files)
    kept = lines.dropna(subset=list(OBSERVED_REQUIRED))
    return (kept.withColumn("wind_speed_kmh", F.col("wind_speed_ms") * F.lit(MS_KMH))
            .select(*OBSERVED_COLUMNS))


def observed_drop_counts(obs_files: DataFrame) -> DataFrame:
    """Per file: data lines read, levels kept and lines dropped for a missing required value."""
    lines = observed_lines(obs_files)
    complete = F.lit(True)
    for c in OBSERVED_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return (lines.groupBy("file_path")
            .agg(F.count("*").alias("lines"), F.count_if(complete).alias("levels"))
            .withColumn("dropped", F.col("lines") - F.col("levels")))


# ---------------------------------------------------------------------------
# Station forecasts (long form).


def forecast_path_parts() -> tuple[Column, Column]:
    """Station code and init time in a station-forecast file's path."""
    date, hour, code = (F.regexp_extract("file_path", FORECAST_PATH, i) for i in (1, 2, 3))
    return F.upper(code), F.try_to_timestamp(F.concat_ws(" ", date, hour), F.lit("yyyyMMdd HH"))


def forecast_cells(fx_files: DataFrame) -> DataFrame:
    """One row per cell line of the latest landing of each station-forecast file.

    Lines 1 and 3 are ignored and line 2 names the columns; date, hour and
    station code come from the path.
    """
    latest = latest_landing(fx_files)
    lines = _data_lines(latest, 1, 3, ["file_path"])
    cell = lambda name: _cell(F.col("cells"), F.col("header"), name)
    station_code, init_time = forecast_path_parts()
    hour = parse_decimal(cell("Fcst_Hr"))
    return lines.select(
        "file_path",
        station_code.alias("station_code"),
        init_time.alias("init_time"),
        F.when(hour == F.floor(hour), hour.cast("int")).alias("forecast_hour"),
        parse_decimal(cell("Level")).alias("pressure_hpa"),
        F.upper(F.trim(cell("Variable"))).alias("variable"),
        parse_decimal(cell("Value")).alias("value"))


def _forecast_cells_in_band(fx_files: DataFrame, hours) -> DataFrame:
    low, high = FORECAST_LEVEL_BAND
    return (forecast_cells(fx_files)
            .where(F.col("pressure_hpa").between(low, high) & F.col("forecast_hour").isin(*hours)))


def _forecast_wide(fx_files: DataFrame, hours) -> DataFrame:
    """Cells pivoted to one row per file, hour and level; ``repeated`` says that some variable, read or not, came twice.

    A conditional aggregate with the variable list fixed up front: one
    hash aggregate, partially applied before the shuffle.
    """
    cells = _forecast_cells_in_band(fx_files, hours)
    aggs = [(F.count("variable") > F.size(F.collect_set("variable"))).alias("repeated")]
    for v in FORECAST_VARIABLES:
        is_v = F.col("variable") == v
        aggs.append(F.max(F.when(is_v, F.col("value"))).alias(v.lower()))
    return cells.groupBy("file_path", "station_code", "init_time", "forecast_hour", "pressure_hpa").agg(*aggs)


def forecast_duplicate_cells(fx_files: DataFrame, hours=STATION_FORECAST_HOURS) -> DataFrame:
    """Cells (file, hour, level, variable) given more than once, with their copies and distinct values."""
    cells = _forecast_cells_in_band(fx_files, hours).where(F.col("variable").isNotNull())
    return (cells.groupBy("file_path", "forecast_hour", "pressure_hpa", "variable")
            .agg(F.count("*").alias("copies"), F.count_distinct("value").alias("values"))
            .where(F.col("copies") > 1))


def forecast_levels(fx_files: DataFrame, hours=STATION_FORECAST_HOURS) -> DataFrame:
    """Wide typed forecast levels per lead hour; cells with copies drop their whole level."""
    wide = _forecast_wide(fx_files, hours)
    kept = wide.where(~F.col("repeated") & F.col("tt").isNotNull() & F.col("es").isNotNull())
    valid = F.col("init_time") + F.make_dt_interval(F.lit(0), F.col("forecast_hour"))
    return kept.select(
        "file_path", "station_code", "init_time", "forecast_hour", valid.alias("valid_time"), "pressure_hpa",
        F.col("tt").alias("temp_c"), (F.col("tt") - F.col("es")).alias("dewpoint_c"),
        F.col("wd").alias("wind_dir_deg"), (F.col("uv") * F.lit(KNOT_KMH)).alias("wind_speed_kmh"),
        (F.col("gz") * F.lit(10.0)).alias("height_m"))


# ---------------------------------------------------------------------------
# Uploaded wide profiles.


def _user_lines(user_files: DataFrame) -> DataFrame:
    return _data_lines(user_files, 0, 1, ["file_path"], strip_bom=True)


def user_file_headers(user_files: DataFrame) -> DataFrame:
    """Each upload with its missing required columns (in the required order) and whether it has hours."""
    header = _header(F.get(_lines(), 0), strip_bom=True)
    missing = F.filter(F.array(*[F.lit(n) for n in USER_REQUIRED]), lambda n: ~F.array_contains(header, n))
    return user_files.select("file_path", "landed_at", missing.alias("missing_columns"),
                             F.array_contains(header, USER_HOUR).alias("has_hour"))


def rejected_user_files(user_files: DataFrame) -> DataFrame:
    """Uploads missing required columns, naming every missing one."""
    return (user_file_headers(user_files).where(F.size("missing_columns") > 0)
            .select("file_path", "landed_at", "missing_columns",
                    F.concat(F.lit("missing required columns: "), F.array_join("missing_columns", ", "))
                    .alias("message")))


def user_profiles(user_files: DataFrame) -> DataFrame:
    """Levels of uploads that carry every required column; rows lacking a required value are dropped.

    ``forecast_hour`` is truncated toward zero when the file has it (rows
    without it are dropped) and NULL otherwise.  ``level_ord`` numbers rows
    from 1 by forecast hour, then pressure descending, then file line.
    """
    lines = _user_lines(user_files)
    typed = [parse_decimal(_cell(F.col("cells"), F.col("header"), name)).alias(col)
             for name, col in USER_REQUIRED.items()]
    has_all = F.forall(F.array(*[F.lit(n) for n in USER_REQUIRED]), lambda n: F.array_contains(F.col("header"), n))
    has_hour = F.array_contains(F.col("header"), USER_HOUR)
    hour = parse_decimal(_cell(F.col("cells"), F.col("header"), USER_HOUR))
    rows = (lines.where(has_all)
            .select("file_path", "line_pos", has_hour.alias("_has_hour"),
                    F.when(has_hour, _trunc_int(hour)).alias("forecast_hour"),
                    *typed))
    rows = rows.dropna(subset=list(USER_REQUIRED.values()))
    rows = rows.where(~F.col("_has_hour") | F.col("forecast_hour").isNotNull())
    w = Window.partitionBy("file_path").orderBy(F.asc_nulls_first("forecast_hour"), F.desc("pressure_hpa"),
                                                F.asc("line_pos"))
    return rows.withColumn("level_ord", F.row_number().over(w).cast("long")).select(*USER_COLUMNS)


def _trunc_int(x: Column) -> Column:
    """Truncate toward zero to an integer; NULL when out of range."""
    return F.when(F.abs(x) < F.lit(2.0 ** 31), F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("int"))
