"""The point-value work list of one site and the addresses it leads to, from a made-up catalog."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import datetime

import pytest

from sondekit.plans import catalog
from sondekit.plans.loading import fetch_manifest, planned_addresses

NOON = datetime(2024, 1, 5, 12)


@pytest.fixture(scope="module")
def plan(spark):
    times = {"time": ["2024-01-05T12:00:00Z/2024-01-05T18:00:00Z/PT3H"]}
    layers = spark.createDataFrame(
        [("c1", NOON, 0, "RDPS.PRES_TT.850", times), ("c1", NOON, 1, "RDPS.PRES_ES.850", times),
         ("c1", NOON, 2, "RDPS_PRES_WSPD_850mb", times), ("c1", NOON, 3, "RDPS.PRES_WD.850", {**times, "pressure": ["850"]})],
        "catalog_id string, fetched_at timestamp, layer_ord int, name string, dims map<string,array<string>>")
    sites = spark.createDataFrame([("CYXX", "RDPS", 49.0253, -122.36)], "site_id string, model string, lat double, lon double")
    return catalog.sample_request_plan(layers, sites).cache()


def test_every_time_has_eleven_levels_of_four_variables_and_terrain(plan):
    rows = plan.collect()
    assert Counter(r["valid_time"].hour for r in rows) == {12: 45, 15: 45, 18: 45}
    noon = Counter(r["variable"] for r in rows if r["valid_time"] == NOON)
    assert noon == {"TT": 11, "DEPR": 11, "WSPD": 11, "WDIR": 11, "GZ": 1}
    assert len({r["request_key"] for r in rows}) == len(rows)


def test_key_is_the_digest_of_layer_time_point_box_and_level(plan):
    rows = {(r["variable"], r["pressure_hpa"]): r for r in plan.where(plan.valid_time == NOON).collect()}
    for at, layer, level in ((("TT", 500), "RDPS.PRES_TT.500", ""), (("WDIR", 500), "RDPS.PRES_WD.850", "|500")):
        r = rows[at]
        box = ",".join(f"{r[c]:.4f}" for c in ("south", "west", "north", "east"))
        text = f"{layer}|2024-01-05T12:00:00Z|49.0253|-122.3600|{box}{level}"
        assert r["layer_name"] == layer and r["request_key"] == hashlib.md5(text.encode()).hexdigest()


def test_addresses_of_the_plan(spark, plan):
    found = planned_addresses(plan).collect()
    assert Counter(r["kind"] for r in found) == {"point_value": 135, "raster": 3, "column": 12}
    assert len({r["url"] for r in found}) == len(found)
    r = plan.where((plan.valid_time == NOON) & (plan.variable == "WDIR") & (plan.pressure_hpa == 500)).first()
    box = ",".join(f"{r[c]:.4f}" for c in ("south", "west", "north", "east"))
    address = next(x["url"] for x in found if "PRES_WD" in x["url"] and x["url"].endswith("&pressure=500") and "T12" in x["url"])
    assert f"&bbox={box}&" in address and f"&i={r['pix_i']}&j={r['pix_j']}&" in address
    terrain = [x["kind"] for x in found if "RDPS.ETA_GZ" in x["url"]]
    assert Counter(terrain) == {"point_value": 3, "raster": 3}


def test_manifest_lists_each_file_once(spark, plan):
    routed = spark.createDataFrame(
        [("observed", 71119, None, NOON), ("observed", 71119, None, NOON), ("station_forecast", None, "cyxx", NOON),
         ("gridded", None, "CYXX", NOON)], "source string, wmo_id int, station_code string, req_time timestamp")
    files = {r["kind"]: r["url"] for r in fetch_manifest(routed, plan.limit(0)).collect()}
    assert set(files) == {"observed", "station_forecast"}
    assert "id=71119" in files["observed"] and "2024-01-05%2012:00:00" in files["observed"]
    assert files["station_forecast"].endswith("ProgTephi_12_CYXX.csv")
