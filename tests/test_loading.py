"""What becomes of each request, on made-up soundings of every source."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from sondekit.plans.loading import forecast_verification, load_soundings, observed_at_levels
from sondekit.sources.files import forecast_duplicate_cells, forecast_levels

NOON = datetime(2024, 1, 5, 12)


def test_every_request_is_loaded_waiting_or_rejected(spark):
    routed = spark.createDataFrame([
        (1, "user_file", "up.csv", None, None, "HRDPS", "up.csv", NOON, 0.0, 0.0),
        (2, "observed", None, 71119, None, "HRDPS", "CWSE", NOON, 53.5, -114.1),
        (3, "station_forecast", None, None, "CYXX", "HRDPS", "CYXX", NOON, 49.0, -122.4),
        (4, "gridded", None, None, "CYVR", "HRDPS", "CYVR#7", NOON, 49.19, -123.18),
        # Another station with the same code: the samples are not taken there.
        (5, "gridded", None, None, "CYVR", "HRDPS", "CYVR#9", NOON, 43.74, -59.51)],
        "request_id long, source string, input_file string, wmo_id int, station_code string, req_model string, site_id string, req_time timestamp, "
        "res_lat double, res_lon double")
    level = "pressure_hpa double, temp_c double, dewpoint_c double, wind_dir_deg double, height_m double"
    values = (850.0, 1.0, 0.0, 90.0, 1500.0)
    uploads = spark.createDataFrame([("up.csv", None, *values, 36.0)], f"file_path string, forecast_hour int, {level}, wind_speed_kmh double")
    observed = spark.createDataFrame([(71119, NOON, *values, 10.0)], f"wmo_id int, valid_time timestamp, {level}, wind_speed_ms double")
    stations = spark.createDataFrame([("CYXX", NOON, NOON, 0, *values, 36.0)],
                                     f"station_code string, init_time timestamp, valid_time timestamp, forecast_hour int, {level}, wind_speed_kmh double")
    profiles = spark.createDataFrame([(run, "CYVR@4919@-12318", "HRDPS", NOON, NOON, 0, *values, float(run)) for run in (8, 9)],
                                     f"run_id long, site_id string, model string, init_time timestamp, valid_time timestamp, forecast_hour int, {level}, wind_speed_ms double")
    rejected = spark.createDataFrame([(6, "bad_date")], "request_id long, reason string")
    rows = load_soundings(routed, rejected, uploads, observed, stations, profiles).orderBy("request_id").collect()
    assert [(r["request_id"], r["status"], r["reason"]) for r in rows] == [
        (1, "loaded", None), (2, "loaded", None), (3, "loaded", None), (4, "loaded", None), (5, "waiting", None), (6, "rejected", "bad_date")]
    assert [r["valid_time"] for r in rows[:4]] == [NOON] * 4
    assert [round(r["wind_speed_ms"]) for r in rows[:4]] == [10, 10, 10, 9]


def test_a_standard_level_at_the_top_is_kept(spark):
    levels = spark.createDataFrame([("f", 1, NOON, i, p, t) for i, (p, t) in enumerate([(1000.0, 10.0), (850.0, 0.0), (700.0, -9.0)])],
                                   "file_path string, wmo_id int, valid_time timestamp, level_ord int, pressure_hpa double, temp_c double")
    found = {r["pressure_hpa"]: r["obs_temp_c"] for r in observed_at_levels(levels).collect()}
    assert found[1000] == 10 and found[850] == 0 and round(found[700], 9) == -9


def test_any_variable_given_twice_drops_the_level(spark):
    # Made-up file: HR, which is not read, comes twice at 850 hPa.
    cells = [("TT", 850, 1), ("ES", 850, 2), ("HR", 850, 80), ("HR", 850, 81), ("TT", 700, -5), ("ES", 700, 3), ("HR", 700, 60)]
    content = "\n".join(["title", "Variable,Level,Fcst_Hr,Value", "---", *(f"{v},{p},6,{x}" for v, p, x in cells)])
    files = spark.createDataFrame([("datamart/20240105/12/ProgTephi_12_CYXX.csv", NOON, content)],
                                  "file_path string, landed_at timestamp, content string")
    assert [r["pressure_hpa"] for r in forecast_levels(files).collect()] == [700]
    assert [(r["variable"], r["copies"]) for r in forecast_duplicate_cells(files).collect()] == [("HR", 2)]


def test_errors_of_forecasts_at_the_observed_place(spark):
    # Two files of one station and hour are averaged; another station has the same code elsewhere.
    observed = spark.createDataFrame(
        [(f, wmo, NOON, i, p, t) for f, wmo, warmer in (("a", 71119, 0.0), ("b", 71119, 2.0), ("c", 71000, 50.0))
         for i, (p, t) in enumerate([(1000.0, 10.0 + warmer), (700.0, -9.0 + warmer)])],
        "file_path string, wmo_id int, valid_time timestamp, level_ord long, pressure_hpa double, temp_c double")
    stations = spark.createDataFrame(
        [(2, 49.02, -122.36, 5, 5, "Here", "ca", "BC", None, "cyxx", 71119), (3, 60.0, -100.0, 5, 5, "Elsewhere", "ca", "NU", None, "CYXX", None)],
        "line_no long, lat double, lon double, elev_m int, rdps_elev_m int, name string, country string, prov string, "
        "upperair_obs string, iata_code string, wmo_id int")
    temps = {(1000, 6): 12.0, (850, 6): 5.0, (700, 6): -8.0, (1000, 30): 8.0, (500, 30): -30.0}
    rows = [(site, "RDPS", NOON - timedelta(hours=lead), NOON, p, t + off)
            for site, off in (("CYXX@4902@-12236", 0.0), ("CYXX@6000@-10000", 99.0)) for (p, lead), t in temps.items()]
    profiles = spark.createDataFrame(rows, "site_id string, model string, init_time timestamp, valid_time timestamp, pressure_hpa int, temp_c double")
    truth = lambda p: 11.0 - 19.0 * math.log(1000 / p) / math.log(1000 / 700)
    found = {r["lead_h"]: r for r in forecast_verification(profiles, observed, stations).collect()}
    assert set(found) == {6, 30}
    for lead, r in found.items():
        errors = [t - truth(p) for (p, hours), t in temps.items() if hours == lead and p >= 700]
        assert (r["pairs"], r["soundings"]) == (len(errors), 1)
        assert (r["bias_c"], r["mae_c"], r["rmse_c"]) == pytest.approx((
            sum(errors) / len(errors), sum(map(abs, errors)) / len(errors), math.sqrt(sum(e * e for e in errors) / len(errors))))
