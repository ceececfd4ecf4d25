"""Request validation, station matching, routing and site labels on made-up requests."""

from __future__ import annotations

from datetime import datetime

from sondekit.plans import requests as rp

REQ_SCHEMA = ("request_id long, submitted_at timestamp, kind string, date string, hour string, model string, "
              "station_id string, lat double, lon double, input_file string, zoom boolean")
STN_SCHEMA = ("line_no long, lat double, lon double, elev_m int, rdps_elev_m int, name string, country string, "
              "prov string, upperair_obs string, iata_code string, wmo_id int")
FILES_SCHEMA = "file_path string, landed_at timestamp, content string"

T0 = datetime(2024, 1, 20, 12)

# Made-up stations: a code shared by two lines, two stations in one 0.1-degree cell.
STATIONS = [
    (2, 53.55, -113.49, 671, 680, "Edmonton", "ca", "AB", "y", "CYEG", 71123),
    (3, 49.19, -123.18, None, 5, "Vancouver", "ca", "BC", None, "cyvr", None),
    (4, 49.21, -123.15, 10, 5, "Near Vancouver", "ca", "BC", None, "CYVX", None),
    (5, 60.0, -100.0, 100, 100, "Dup", "ca", "NU", None, "CYEG", 71999),
]

REQUESTS = [
    (1, T0, " OBS ", "2024-01-20", "12", "rdps", "cyeg", None, None, None, False),      # valid obs by code
    (2, T0, "fx", "20240119", "00", "all", None, 49.2, -123.2, None, False),         # point in a station cell
    (3, T0, "fx", "2024-01-19", "6", "RDPS", "CYEG", None, None, None, False),       # bad hour
    (4, T0, "obs", "2024-01-19", "00", "gdps", None, 49.2, -123.2, None, False),       # obs needs a station
    (5, T0, "fx", "2024-01-21", "00", "GDPS", "71123", None, None, None, False),     # future date
    (6, T0, "fx", "2023-12-01", "00", "GDPS", "71123", None, None, None, False),     # expired forecast
    (7, T0, "fx", "2024-01-19", "12", "HRDPS", None, 10.0, 10.0, None, False),       # outside HRDPS domain
    (8, T0, "fx", "2024-01-19", "12", "GDPS", None, None, None, "up/missing.csv", False),
    (9, T0, "junk", "2024-01-19", "12", "GDPS", "CYEG", None, None, None, False),
    (10, T0, "fx", "2024-01-19", "12", "RDPS", "zzzz", None, None, None, False),     # unknown station
    (11, T0, "fx", "2024-01-19", "12", "GDPS", None, None, None, "up/a.csv", False),
    (12, T0, "fx", "2024-01-19", "12", "GDPS", None, 5.0, None, None, False),        # one coordinate only
]


def _frames(spark):
    req = spark.createDataFrame(REQUESTS, REQ_SCHEMA)
    stn = spark.createDataFrame(STATIONS, STN_SCHEMA)
    uf = spark.createDataFrame([("up/a.csv", T0, "pressure_hPa\n")], FILES_SCHEMA)
    return req, stn, uf


def test_validation_reasons(spark):
    req, _, uf = _frames(spark)
    got = {r.request_id: (r.mode, r.reject_reason) for r in rp.request_validation(req, uf).collect()}
    assert got[1] == ("station", None)
    assert got[2] == ("point", None)
    assert got[3][1] == "bad_hour"
    assert got[4][1] == "obs_needs_station"
    assert got[5][1] == "future_date"
    assert got[6][1] == "forecast_expired"
    assert got[8] == ("file", "file_not_found")
    assert got[9][1] == "bad_kind"
    assert got[11] == ("file", None)
    assert got[12] == ("none", "no_location")


def test_station_matching_first_in_file_order(spark):
    req, stn, _ = _frames(spark)
    by_id = {r.request_id: (r.match_type, r.line_no) for r in rp.station_match_by_id(req, stn).collect()}
    assert by_id[1] == ("code", 2)
    assert by_id[5] == ("wmo", 2)
    assert by_id[10] == ("none", None)
    by_pt = {r.request_id: r.line_no for r in rp.station_match_by_point(req, stn).collect()}
    assert by_pt[2] == 3


def test_routing_and_labels(spark):
    req, stn, uf = _frames(spark)
    routes = {(r.request_id, r.model): r.source for r in rp.request_routing(req, stn, uf).collect()}
    assert routes[(1, None)] == "observed"
    assert routes[(2, "RDPS")] == "station_forecast"
    assert routes[(2, "HRDPS")] == "gridded" and routes[(2, "GDPS")] == "gridded"
    assert routes[(7, "HRDPS")] == "rejected"
    assert routes[(10, "RDPS")] == "rejected"
    assert routes[(11, "GDPS")] == "user_file"
    labels = {r.request_id: (r.site_id, r.site_prefix) for r in rp.site_labels(req, stn, uf).collect()}
    assert labels[2] == ("CYVR", "cyvr")  # the prefix keeps the code as the station list writes it
    assert labels[7] == ("10.00,10.00", "UNKN")
    assert labels[11][0] == "up/a.csv"
    rejected = {r.request_id: r.reason for r in rp.rejected_requests(req, stn, uf).collect()}
    assert rejected[7] == "outside_domain" and rejected[10] == "station_not_found"
    assert 1 not in rejected and 2 not in rejected


def test_sample_box_centres_the_point(spark):
    req, _, _ = _frames(spark)
    boxes = rp.sample_box_pixels(req).collect()
    assert boxes and all((b.pix_x, b.pix_y) == (25, 25) for b in boxes)


def test_a_point_label_rounds_the_stored_number(spark):
    # 49.135 is stored just below itself, so two decimals give 49.13; 0.125 is stored exactly and goes to the even digit.
    req = spark.createDataFrame([(1, T0, "fx", "2024-01-19", "12", "GDPS", None, 49.135, 0.125, None, False)], REQ_SCHEMA)
    _, stn, uf = _frames(spark)
    assert rp.request_resolution(req, stn, uf).first()["name"] == f"Point {49.135:.2f}N, {0.125:.2f}E" == "Point 49.13N, 0.12E"
