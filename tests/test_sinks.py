"""Sinks: CSV soundings read back by the upload reader give the same levels."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from sondekit.plans import forecast, observed
from sondekit.sources import files
from sondekit.sources.sinks import export_profiles, read_landed_folder, write_soundings, write_table


def test_csv_soundings_round_trip(spark, small_dir):
    profiles = forecast.profiles_from(spark, small_dir).where("model = 'RDPS'")
    out = tempfile.mkdtemp(prefix="soundings-csv-")
    write_soundings(profiles, out, fmt="csv")
    landed = read_landed_folder(spark, out, relative_to=out)
    back = files.user_profiles(landed)
    got = sorted((r.forecast_hour, r.pressure_hpa, round(r.temp_c, 9), round(r.height_m, 6))
                 for r in back.collect())
    want = sorted((r.forecast_hour, float(r.pressure_hpa), round(r.temp_c, 9), round(r.height_m, 6))
                  for r in profiles.collect())
    assert got == want
    assert landed.where("file_path like 'model=RDPS/%'").count() == landed.count()
    elevations = lambda df, column: sorted(str(r[0]) for r in df.select(df[column].cast("double")).collect())
    written = spark.read.option("header", True).csv(out)
    assert elevations(written, "model_surface_elev_dm") == elevations(profiles, "surface_elev_m")


def test_parquet_soundings_keep_partitions(spark, small_dir):
    profiles = forecast.profiles_from(spark, small_dir)
    out = tempfile.mkdtemp(prefix="soundings-parquet-")
    write_soundings(profiles, out)
    back = spark.read.parquet(out)
    assert back.count() == profiles.count()
    assert {"model", "init_date"} <= set(back.columns)
    with pytest.raises(ValueError):
        write_soundings(profiles, out, fmt="xml")


@pytest.mark.parametrize("write, column", [
    (observed.write_observed_levels, "valid_time"), (observed.write_forecast_levels, "init_time"),
    (lambda df, path: write_table(df, path, ("site",)), "valid_time")])
def test_writers_replace_only_the_partitions_they_write(spark, write, column):
    out = tempfile.mkdtemp(prefix="levels-")
    rows = lambda *r: spark.createDataFrame(r, f"{column} timestamp, site string, temp_c double")
    write(rows((datetime(2024, 1, 1), "a", 1.0), (datetime(2024, 1, 2), "b", 2.0)), out)
    write(rows((datetime(2024, 1, 2), "b", 3.0)), out)
    assert sorted((r["site"], r["temp_c"]) for r in spark.read.parquet(out).collect()) == [("a", 1.0), ("b", 3.0)]


@pytest.mark.parametrize("unit, height, ground", [("m", 1500.0, 720.0), ("dam", 150.0, 72.0)])
def test_exported_heights_in_either_unit(spark, unit, height, ground):
    rows = [("a", 850, 1.0, 0.5, 90.0, 10.0, 1500.0, 720.0, 6), ("a", 700, 1.0, None, 90.0, 10.0, 3000.0, 720.0, 6)]
    levels = spark.createDataFrame(rows, "site string, pressure_hpa int, temp_c double, dewpoint_c double, wind_dir_deg double, "
                                         "wind_speed_ms double, height_m double, surface_elev_m double, forecast_hour int")
    exported = export_profiles(levels, ("site",), unit)
    assert exported.columns[1:] == ["pressure_hPa", "temperature_C", "dew point temperature_C", "wind direction_degree",
                                    "wind speed_kmh", "geopotential height_dm", "model_surface_elev_dm", "forecast_hour"]
    assert [tuple(r) for r in exported.collect()] == [("a", 850, 1.0, 0.5, 90.0, 36.0, height, ground, 6)]
