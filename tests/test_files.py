"""Parsing of landed observed, station-forecast and uploaded profile files."""

from __future__ import annotations

from datetime import datetime

import pytest

from sondekit.plans import observed as observed_plans
from sondekit.sources import files

LANDED = "file_path string, landed_at timestamp, content string"

OBS_HEADER = ("pressure_hPa,geopotential height_m,temperature_C,dew point temperature_C,relative humidity_%,"
              "wind direction_degree,wind speed_m/s")


def _landed(spark, rows):
    return spark.createDataFrame(rows, LANDED)


def test_observed_latest_landing_and_dirty_cells(spark):
    # Made-up observed files: the second landing of the path revises it; cells hold junk markers.
    old = OBS_HEADER + "\n1000,100,5,1,80,200,3\n"
    new = (OBS_HEADER + "\r\n1000,100,5.5,1,80,200,3\r\n925,///,2,-1,M,,4\r\n925,760,2,-1,70,nan,4\r\n"
           "850, 1500 ,-3,-6,60,250,-\r\n700,3000,-10,,50,260,10\r\n\r\n")
    df = _landed(spark, [("uw/2024-01-02/12/71119.csv", datetime(2024, 1, 2, 14), old),
                         ("uw/2024-01-02/12/71119.csv", datetime(2024, 1, 3, 1), new)])
    rows = sorted(files.observed_levels(df).collect(), key=lambda r: r.level_ord)
    assert [r.level_ord for r in rows] == [1, 3, 4]
    first, repeat, third = rows
    assert first.temp_c == 5.5 and first.wmo_id == 71119
    assert first.valid_time == datetime(2024, 1, 2, 12)
    assert first.wind_speed_kmh == pytest.approx(10.8)
    assert repeat.pressure_hpa == 925 and repeat.wind_dir_deg is None
    assert third.height_m == 1500 and third.wind_speed_ms is None
    drops = files.observed_drop_counts(df).first()
    assert (drops.lines, drops.levels, drops.dropped) == (5, 3, 2)


def test_derived_heights_when_incomplete(spark):
    content = OBS_HEADER + "\n1000,,10,5,70,0,1\n1000,,10,5,70,0,1\n900,,4,0,70,0,1\n800,2000,-2,-5,70,0,1\n"
    df = _landed(spark, [("uw/2024-01-02/00/1.csv", datetime(2024, 1, 2, 1), content)])
    levels = files.observed_levels(df)
    heights = {r.level_ord: r for r in observed_plans.observed_heights(levels).collect()}
    assert heights[1].height_out_m == 0.0 and heights[2].height_out_m == 0.0
    assert heights[3].height_ref == "lowest_level"
    assert 0 < heights[3].height_out_m < heights[4].height_out_m


def test_supplied_heights_when_complete(spark):
    content = OBS_HEADER + "\n1000,110,10,5,70,0,1\n900,990,4,0,70,0,1\n"
    df = _landed(spark, [("uw/2024-01-02/00/1.csv", datetime(2024, 1, 2, 1), content)])
    heights = [r.height_out_m for r in observed_plans.observed_heights(files.observed_levels(df)).collect()]
    assert sorted(heights) == [110.0, 990.0]
    summary = observed_plans.observed_summary(files.observed_levels(df)).first()
    # Diagnostics use heights above the lowest level.
    assert summary.mixing_height_m in (0.0, 880.0)


def test_dewpoint_from_full_humidity_is_temperature(spark):
    content = OBS_HEADER + "\n1000,110,10,5,100,0,1\n900,990,4,0,150,0,1\n"
    df = _landed(spark, [("uw/2024-01-02/00/1.csv", datetime(2024, 1, 2, 1), content)])
    rows = observed_plans.dewpoint_check(files.observed_levels(df)).collect()
    assert all(r.dewpoint_rh_c == pytest.approx(t) for r, t in zip(sorted(rows, key=lambda r: r.level_ord), (10, 4)))


def test_station_forecast_header_order_and_duplicates(spark):
    # Made-up station forecast: columns in a shuffled order, one cell given twice, a level out of band.
    lines = ["free text", "Value,Level,Variable,Fcst_Hr", "-,-,-,-"]
    for var, v in (("TT", "-5"), ("ES", "2"), ("UV", "10"), ("WD", "270"), ("GZ", "15")):
        lines.append(f"{v},1000,{var},6")
        lines.append(f"{v},850,{var},6")
        lines.append(f"{v},50,{var},6")
        lines.append(f"{v},1000,{var},3")
    lines.append("-7,850,TT,6")
    lines.append("NaN,700,TT,6")
    lines.append("3,700,ES,6")
    df = _landed(spark, [("datamart/20240105/12/ProgTephi_12_cwse.csv", datetime(2024, 1, 5, 15),
                          "\n".join(lines) + "\n")])
    rows = files.forecast_levels(df).collect()
    assert [(r.forecast_hour, r.pressure_hpa) for r in rows] == [(6, 1000.0)]
    r = rows[0]
    assert r.station_code == "CWSE" and r.init_time == datetime(2024, 1, 5, 12)
    assert r.valid_time == datetime(2024, 1, 5, 18)
    assert r.dewpoint_c == -7.0 and r.height_m == 150.0 and r.wind_speed_kmh == pytest.approx(18.52)
    dups = files.forecast_duplicate_cells(df).collect()
    assert [(d.pressure_hpa, d.variable, d.copies) for d in dups] == [(850.0, "TT", 2)]


def test_user_files_required_columns_bom_and_order(spark):
    # Made-up uploads: one with a byte-order mark and CRLF, one missing two required columns.
    good = ("﻿pressure_hPa, temperature_C,dew point temperature_C,wind direction_degree,wind speed_kmh,"
            "geopotential height_dm,forecast_hour\r\n850,1,0,10,5,1500,6.9\r\n1000,5,1,10,5,100,6\r\n"
            "900,x,0,10,5,900,6\r\n700,-5,-9,10,5,3000,-0.5\r\n")
    bad = "pressure_hPa,temperature_C,dew point temperature_C,wind direction_degree\n1000,1,0,10\n"
    df = spark.createDataFrame([("u/a.csv", datetime(2024, 1, 1), good), ("u/b.csv", datetime(2024, 1, 1), bad)],
                               LANDED)
    rows = files.user_profiles(df).collect()
    assert [(r.level_ord, r.forecast_hour, r.pressure_hpa) for r in rows] == [(1, 0, 700.0), (2, 6, 1000.0),
                                                                             (3, 6, 850.0)]
    assert rows[1].height_m == 100.0
    rejected = files.rejected_user_files(df).collect()
    assert [(r.file_path, r.missing_columns) for r in rejected] == [
        ("u/b.csv", ["wind speed_kmh", "geopotential height_dm"])]


def test_user_file_without_hours(spark):
    content = ("pressure_hPa,temperature_C,dew point temperature_C,wind direction_degree,wind speed_kmh,"
               "geopotential height_dm\n900,1,0,10,5,900\n1000,5,1,10,5,100\n")
    df = spark.createDataFrame([("u/c.csv", datetime(2024, 1, 1), content)], LANDED)
    rows = files.user_profiles(df).collect()
    assert [(r.level_ord, r.forecast_hour, r.pressure_hpa) for r in rows] == [(1, None, 1000.0), (2, None, 900.0)]


def test_file_ingest_on_landed_tables(spark, small_dir):
    from sondekit.sources.tables import read_table
    obs = files.observed_levels(read_table(spark, small_dir, "obs_files"))
    assert obs.count() > 0
    keys = obs.select("file_path", "level_ord")
    assert keys.distinct().count() == keys.count()
    fx = files.forecast_levels(read_table(spark, small_dir, "fx_files"))
    fkeys = fx.select("file_path", "forecast_hour", "pressure_hpa")
    assert fkeys.distinct().count() == fkeys.count()


def test_observed_product_names(spark):
    levels = spark.createDataFrame([("a", 71119, datetime(2024, 1, 5, 12)), ("a", 71119, datetime(2024, 1, 5, 12)),
                                    ("b", 71000, datetime(2024, 1, 6)), ("c", 71001, datetime(2024, 1, 6))],
                                   "file_path string, wmo_id int, valid_time timestamp")
    # Two stations share a WMO id, and one has a blank code.
    stations = spark.createDataFrame(
        [(3, 1.0, 2.0, 5, 5, "Later", "ca", "AB", None, "CLAT", 71119), (2, 3.0, 4.0, 6, 6, "Stony Plain", "ca", "AB", "y", "cwse", 71119),
         (4, 5.0, 6.0, None, 7, "Blank", "ca", "AB", None, " ", 71001)],
        "line_no long, lat double, lon double, elev_m int, rdps_elev_m int, name string, country string, prov string, "
        "upperair_obs string, iata_code string, wmo_id int")
    rows = observed_plans.product_catalog(levels, stations).orderBy("file_path").collect()
    assert [(r.site, r.station_name, r.lat) for r in rows] == [("cwse", "Stony Plain", 3.0), ("71000", None, None), ("71001", "Blank", 5.0)]
    assert rows[0].product_name == "cwse_obs_20240105_12UTC_skewT" and rows[0].zoom_product_name == "cwse_obs_20240105_12UTC_skewT_loweratmos"
    assert rows[0].title == "Observed Skew-T for Stony Plain valid 20240105 12UTC"
    assert rows[1].title == "Observed Skew-T for 71000 valid 20240106 00UTC"
