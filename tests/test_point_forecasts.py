"""Soundings from grid columns or responses, and overlays of them, against plain loops on made-up forecasts."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sondekit.constants import STANDARD_LEVELS
from sondekit.plans.overlays import model_overlay, time_overlay
from sondekit.plans.responses import point_forecasts
from tests import scalar_soundings
from tests.shuffles import shuffled

START = datetime(2024, 1, 5, 12)
VARIABLES = ("TT", "DEPR", "WSPD", "WDIR")
PLANNED = "forecast_id long, site_id string, model string, planned_at timestamp, lat double, lon double"
REQUESTS = "forecast_id long, valid_time timestamp, variable string, pressure_hpa int, layer string, request_key string"
RESPONSES = "request_key string, fetched_at timestamp, status int, body string"
CELLS = "forecast_id long, valid_time timestamp, variable string, pressure_hpa double, lat double, lon double, value double"


def hours(n: int) -> datetime:
    return START + timedelta(hours=n)


def value_of(draw, variable):
    return round({"TT": draw.uniform(-40, 10), "DEPR": draw.uniform(-0.3, 9), "WSPD": draw.choice([0.0, draw.uniform(1, 30)]),
                  "WDIR": draw.uniform(0, 360)}[variable], 2)


@pytest.fixture(scope="module")
def made_up():
    """Five models' forecasts for one place; some soundings have columns, some of those are of no use."""
    draw = random.Random(8)
    planned, requests, responses, cells = [], [], [], []
    for forecast, (model, at) in enumerate([("HRDPS", 0), ("HRDPS", 1), ("RDPS", 1), ("GDPS", 1), ("GDPS", 1)], 1):
        planned.append((forecast, "CYXX", model, hours(at), 49.0, -122.5))
        for step in (3, 6, 9, 15):
            for level in (1000, 850, 500):
                for variable in VARIABLES:
                    if (forecast, step) != (2, 9) and draw.random() < 0.95:
                        key = f"{forecast}-{step}-{variable}-{level}"
                        requests.append((forecast, hours(step), variable, level, "L", key))
                        responses.append((key, hours(at), 200, f"value_0 = '{value_of(draw, variable)}'"))
            kind = draw.choice(["none", "bad", "good", "good"]) if (forecast, step) != (2, 9) else "bad"
            for variable in VARIABLES if kind != "none" else ():
                # The place lies midway between two latitudes, and 975 hPa midway between two levels.
                for p in (1000.0, 950.0, 900.0, 850.0, 700.0, 300.0, 100.0):
                    for lat in (48.5, 49.5):
                        for lon in (-123.0, -122.25, -122.0):
                            bad = draw.choice([-1000.0, -9999.0, math.nan, None, math.inf])
                            value = bad if kind == "bad" or draw.random() < 0.04 else value_of(draw, variable)
                            if draw.random() < 0.97:
                                cells.append((forecast, hours(step), variable, p, lat, lon, value))
    return planned, requests, responses, cells + cells[:5]


@pytest.fixture(scope="module")
def tables(spark, made_up):
    return [spark.createDataFrame(rows, schema) for rows, schema in zip(made_up, (PLANNED, REQUESTS, RESPONSES, CELLS))]


def plainly(planned, requests, responses, cells):
    """Every sounding's levels by the definition: (source, forecast hour, levels) by forecast and time."""
    sample = lambda f, valid, variable, level, value: dict(
        run_id=f, site_id="", model="", init_time=START, valid_time=valid, variable=variable, pressure_hpa=level, value=value,
        fetched_at=START, sample_id=0)
    body = {key: float(text.split("'")[1]) for key, _, _, text in responses}
    answered = [sample(f, valid, variable, level, body[key]) for f, valid, variable, level, _, key in requests]
    column = []
    for f, valid, variable in {c[:3] for c in cells}:
        cube = {c[3:6]: c[6] for c in cells if c[:3] == (f, valid, variable)}
        lat, lon = next((p[4], p[5]) for p in planned if p[0] == f)
        nearest = lambda axis, wanted: min({c[axis] for c in cube}, key=lambda x: (abs(x - wanted), -x))
        for level in STANDARD_LEVELS:
            value = cube.get((nearest(0, level), nearest(1, lat), nearest(2, lon)))
            column.append(sample(f, valid, variable, level, value))
    both = {name: scalar_soundings.forecast_profiles(rows) for name, rows in (("response", answered), ("column", column))}
    chosen = {key: ("column" if key in both["column"] else "response") for key in {**both["response"], **both["column"]}}
    first = {f: min(key[4] for key in chosen if key[0] == f) for f in {key[0] for key in chosen}}
    return {(key[0], key[4]): (source, (key[4] - first[key[0]]).total_seconds() // 3600, both[source][key]) for key, source in chosen.items()}


def test_soundings_equal_a_search_of_every_cell(tables, made_up):
    expected = {(*key, lv["pressure_hpa"]): (source, hour, lv["temp_c"], lv["dewpoint_c"], lv["wind_speed_ms"], lv["wind_dir_deg"], lv["height_m"])
                for key, (source, hour, levels) in plainly(*made_up).items() for lv in levels}
    rows = point_forecasts(*tables).collect()
    found = {(r["forecast_id"], r["valid_time"], r["pressure_hpa"]): (
        r["source"], r["forecast_hour"], r["temp_c"], r["dewpoint_c"], r["wind_speed_ms"], r["wind_dir_deg"], r["height_m"]) for r in rows}
    assert len(rows) == len(found) and {v[0] for v in found.values()} == {"column", "response"}
    assert found.keys() == expected.keys()
    for key in found:
        assert found[key][0] == expected[key][0] and found[key][1:] == pytest.approx(expected[key][1:], rel=1e-9), key


def test_models_side_by_side_each_from_its_newest_usable_forecast(tables, made_up):
    soundings = plainly(*made_up)
    # The newer HRDPS forecast has nothing at nine hours, so the older one counts there.
    assert (2, hours(9)) not in soundings and (1, hours(9)) in soundings
    expected = {}
    for step in (3, 6, 9, 15):
        newest = {model: next((f for f in order if (f, hours(step)) in soundings), None)
                  for model, order in (("hrdps", (2, 1)), ("rdps", (3,)), ("gdps", (5, 4)))}
        levels = {m: {lv["pressure_hpa"]: lv for lv in soundings[f, hours(step)][2]} for m, f in newest.items() if f}
        for p in STANDARD_LEVELS:
            have = {m: lv[p]["temp_c"] for m, lv in levels.items() if p in lv}
            if len(have) > 1:
                expected[hours(step), p] = (len(have), *(have.get(m) for m in ("hrdps", "rdps", "gdps")), max(have.values()) - min(have.values()))
    rows = model_overlay(*tables).collect()
    assert {(r["valid_time"], r["pressure_hpa"]): (r["models"], r["hrdps_temp_c"], r["rdps_temp_c"], r["gdps_temp_c"], r["temp_spread_c"])
            for r in rows} == expected and len(rows) == len(expected)


def test_each_sounding_over_the_one_before_it(tables, made_up):
    soundings, expected = plainly(*made_up), {}
    vector = lambda lv: (-lv["wind_speed_ms"] * math.sin(math.radians(lv["wind_dir_deg"])), -lv["wind_speed_ms"] * math.cos(math.radians(lv["wind_dir_deg"])))
    for (forecast, valid), (_, _, levels) in soundings.items():
        before = max((t for f, t in soundings if f == forecast and t < valid), default=None)
        older = {lv["pressure_hpa"]: lv for lv in soundings[forecast, before][2]} if before else {}
        for lv in levels:
            if (old := older.get(lv["pressure_hpa"])):
                gap = (valid - before).total_seconds() / 3600
                expected[forecast, valid, lv["pressure_hpa"]] = (
                    gap, (lv["temp_c"] - old["temp_c"]) / gap, (lv["dewpoint_c"] - old["dewpoint_c"]) / gap, math.dist(vector(lv), vector(old)) / gap)
    found = {(r["forecast_id"], r["valid_time"], r["pressure_hpa"]): (
        r["gap_h"], r["temp_change_c_per_h"], r["dewpoint_change_c_per_h"], r["wind_change_ms_per_h"])
        for r in time_overlay(point_forecasts(*tables)).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    for key in found:
        assert found[key] == pytest.approx(expected[key], rel=1e-9, abs=1e-9)


def test_laying_soundings_over_each_other_moves_no_levels(tables):
    levels = point_forecasts(*tables)
    assert shuffled(time_overlay(levels)) == shuffled(levels)


def test_samples_move_without_their_site(tables):
    planned, *others = tables
    bytes_moved = lambda site: shuffled(point_forecasts(F.broadcast(planned.withColumn("site_id", F.lit(site))), *others), "dataSize")
    assert bytes_moved("CYXX" * 250) == bytes_moved("CYXX")
