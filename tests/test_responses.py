"""Soundings from landed point-value responses, on made-up forecasts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sondekit.plans.responses import answered_samples, pending_value_requests, response_soundings
from tests.shuffles import shuffled

NOON = datetime(2024, 1, 5, 12)
VALUES = {"TT": -3.0, "DEPR": 2.0, "WSPD": 5.0, "WDIR": 370.0}
PLANNED = "forecast_id long, site_id string, model string, planned_at timestamp, lat double, lon double"
REQUESTS = "forecast_id long, valid_time timestamp, variable string, pressure_hpa int, layer string, request_key string"
RESPONSES = "request_key string, fetched_at timestamp, status int, body string"


def minutes(n: int) -> datetime:
    return NOON + timedelta(minutes=n)


@pytest.fixture(scope="module")
def tables(spark):
    planned = [(1, "CYXX", "HRDPS", NOON, 49.0, -122.0), (2, "CYXX", "HRDPS", minutes(50), 49.0, -122.0)]
    requests, responses = [], []
    for forecast in (1, 2):
        for level in (1000, 850):
            requests += [(forecast, minutes(180), v, level, f"{v}{level}", f"{v}-{level}") for v in VALUES]
        requests.append((forecast, minutes(180), "GZ", 0, "GZ", "GZ"))
    for variable, value in VALUES.items():
        responses.append((f"{variable}-1000", minutes(-60), 200, f"value_0 = '{value}'"))
        responses.append((f"{variable}-1000", minutes(-61), 200, "value_0 = '99'"))
        responses.append((f"{variable}-850", minutes(10), 200, f"value_0 = '{value - 1}'"))
        responses.append((f"{variable}-850", minutes(5), 500, None))
    responses += [("GZ", minutes(20), 503, None), ("GZ", minutes(-5), 404, None)]
    return (spark.createDataFrame(planned, PLANNED), spark.createDataFrame(requests, REQUESTS),
            spark.createDataFrame(responses, RESPONSES))


def test_each_forecast_takes_the_response_that_fits_its_time(tables):
    rows = response_soundings(*tables).orderBy("forecast_id", "pressure_hpa").collect()
    # The second forecast was planned too late for the 1000 hPa responses.
    assert [(r["forecast_id"], r["pressure_hpa"], r["temp_c"], r["wind_dir_deg"]) for r in rows] == [
        (1, 850, -4.0, 9.0), (1, 1000, -3.0, 10.0), (2, 850, -4.0, 9.0)]
    assert {r["forecast_hour"] for r in rows} == {0} and rows[0]["surface_elev_m"] is None


def test_chosen_responses_equal_a_search_of_all(spark):
    draw = random.Random(5)
    times = draw.sample(range(-100, 900), 200)
    # A forecast that was planned twice, keys without a response, failed tries, bodies without a number, lost times and keys.
    planned = [(n % 20, "CYXX", "HRDPS", minutes(draw.randrange(800)), 49.0, -122.0) for n in range(22)]
    answers = [(draw.choice("abcdefgh"), None if n % 40 == 0 else minutes(t), 404 if n % 7 == 0 else 200, None if n % 9 == 0 else float(n % 50))
               for n, t in enumerate(times)] + [(None, minutes(30), 200, 7.0)]
    # Some samples have two requests, each with a key of its own.
    asked = {(f, level): draw.sample([*"abcdefghi", None], draw.choice([1, 1, 2])) for f in range(20) for level in (1000, 850, 500)}
    requests = [(f, minutes(999), "TT", level, "L", key) for (f, level), keys in asked.items() for key in keys]
    requests += [(f, minutes(999), v, level, "L", v) for f, level in asked for v in ("DEPR", "WSPD", "WDIR")]
    responses = [(key, t, status, "none" if value is None else f"value_0 = '{value}'") for key, t, status, value in answers]
    responses += [(v, p[3], 200, "value_0 = '1'") for v in ("DEPR", "WSPD", "WDIR") for p in planned]
    expected = []
    for f, _, _, at, _, _ in planned:
        for level in (1000, 850, 500):
            usable = [(t, value) for key, t, status, value in answers
                      if key and key in asked[f, level] and t and status == 200 and t >= at - timedelta(hours=1)]
            fresh, later = [u for u in usable if u[0] <= at], [u for u in usable if u[0] > at]
            chosen = max(fresh)[1] if fresh else min(later)[1] if later else None
            expected += [(f, level, chosen)] if chosen is not None else []
    tables = (spark.createDataFrame(planned, PLANNED), spark.createDataFrame(requests + requests[:9], REQUESTS),
              spark.createDataFrame(responses + responses[:9], RESPONSES))
    found = [(r["forecast_id"], r["pressure_hpa"], r["temp_c"]) for r in response_soundings(*tables).collect()]
    assert sorted(found) == sorted(expected) and len(found) > 30


def test_requests_and_responses_move_once_to_meet(spark):
    planned = spark.createDataFrame([(1, "CYXX", "HRDPS", NOON, 49.0, -122.0)], PLANNED)
    requests = spark.range(500).selectExpr("1L AS forecast_id", "timestamp '2024-01-05 15:00' + make_interval(0, 0, 0, 0, int(id)) AS valid_time",
                                           "'TT' AS variable", "850 AS pressure_hpa", "'L' AS layer", "concat('key ', id) AS request_key")
    responses = spark.range(1500).selectExpr("concat('key ', id % 500) AS request_key", "200 AS status", "'value_0 = 1' AS body",
                                             "timestamp '2024-01-05 11:30' + make_interval(0, 0, 0, 0, int(id / 500)) AS fetched_at")
    samples = answered_samples(F.broadcast(planned), requests, responses)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as for tables too large to send to every task
    try:
        assert shuffled(samples) == 2000 and samples.count() == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_open_requests_are_listed_with_their_failed_tries(tables):
    rows = {r["request_key"]: r for r in pending_value_requests(*tables).collect()}
    assert set(rows) == {"GZ", *(f"{v}-1000" for v in VALUES)}
    assert (rows["GZ"]["waiting"], rows["GZ"]["failed_tries"], rows["GZ"]["last_status"]) == (2, 1, 503)
    assert (rows["TT-1000"]["waiting"], rows["TT-1000"]["failed_tries"], rows["TT-1000"]["last_status"]) == (1, 0, None)
