"""Catalog layers, time axes, layer naming, response values and freshness."""

from __future__ import annotations

from datetime import datetime

import pytest

from sondekit.plans import catalog

NS = 'xmlns="http://www.opengis.net/wms"'

# A made-up catalog: nested groups, an Extent overriding a Dimension, a layer without a name,
# non-isobaric layers and a layer whose level is a dimension.
DOC = f"""<?xml version="1.0"?>
<WMS_Capabilities {NS}><Capability><Layer><Name>ROOT</Name>
<Layer><Title>group</Title>
  <Layer><Name>RDPS.PRES_TT.850</Name><Dimension name="TIME">2024-01-01T00:00:00Z/2024-01-01T06:00:00Z/PT3H</Dimension>
         <Extent name="time">2024-01-01T00:00:00Z/2024-01-01T12:00:00Z/PT6H, 2024-01-02T:00:00Z,bad, </Extent></Layer>
  <Layer><Title>no name</Title></Layer>
  <Layer><Name>RDPS.PRES_ES.850</Name><Dimension name="time">2024-01-01T00:00:00Z,2024-01-01T03:00:00+01:00</Dimension>
    <Layer><Name>HRDPS.CONTINENTAL_PRES_WSPD_500mb</Name></Layer></Layer>
  <Layer><Name>RDPS.SURFACE_TT.1000</Name></Layer>
  <Layer><Name>RDPS_TGL_WD_40m</Name></Layer>
  <Layer><Name>GDPS.ETA_WDIR.200</Name><Dimension name="time">2024-01-01T00:00:00Z/2023-12-31T00:00:00Z/PT3H</Dimension></Layer>
  <Layer><Name>GDPS_PRES_GZ</Name><Dimension name="pressure">1000,500</Dimension></Layer>
</Layer></Layer></Capability></WMS_Capabilities>"""


def test_level_naming_rules(spark):
    rows = [("c", "GDPS", "T", "GDPS.PRES_TT.850", {}), ("c", "RDPS", "WSPD", "RDPS_PRES_WSPD_850mb", {}),
            ("c", "RDPS", "WDIR", "RDPS_WDIR", {}), ("c", "GDPS", "GZ", "GDPS_GZ", {"elevation": ["1"],
                                                                               "pressure": ["2"]})]
    choice = spark.createDataFrame(rows, "catalog_id string, model string, variable string, layer_name string, "
                                         "dims map<string,array<string>>")
    names = {(r.variable, r.pressure_hpa): (r.layer_name, r.level_dim, r.base_name)
             for r in catalog.level_layer_names(choice).collect()}
    assert names[("T", 250)] == ("GDPS.PRES_TT.250.3h", None, "GDPS.PRES_TT")
    assert names[("T", 500)] == ("GDPS.PRES_TT.500", None, "GDPS.PRES_TT")
    assert names[("WSPD", 100)] == ("RDPS_PRES_WSPD_100mb", None, "RDPS_PRES_WSPD")
    assert names[("WDIR", 925)] == ("RDPS_WDIR_925mb", None, "RDPS_WDIR")
    assert names[("GZ", 700)] == ("GDPS_GZ", "elevation", "GDPS_GZ")


def test_point_values_and_freshness(spark):
    # Made-up response bodies.
    rows = [("k1", datetime(2024, 1, 1, 10), 200, "x = '-1'\nvalue_0 = 'n/a'\r\nBand1 = '-12.50 '\n"),
            ("k1", datetime(2024, 1, 1, 11), 200, "value = \"--\""),
            ("k2", datetime(2024, 1, 1, 9), 503, "value = 1"),
            ("k3", datetime(2024, 1, 1, 12), 200, "Value_0 = ' 7e1'")]
    resp = spark.createDataFrame(rows, "request_key string, fetched_at timestamp, status int, body string")
    values = [(r.request_key, r.value) for r in catalog.point_values(resp).orderBy("fetched_at").collect()]
    assert values == [("k2", None), ("k1", -12.5), ("k1", None), ("k3", 70.0)]
    fresh = {r.request_key: r for r in catalog.response_freshness(resp, as_of="2024-01-01 12:00:01").collect()}
    assert fresh["k1"].state == "pending" and fresh["k1"].latest_fetched_at == datetime(2024, 1, 1, 11)
    assert fresh["k2"].state == "pending" and fresh["k2"].latest_fetched_at is None
    assert fresh["k3"].state == "fresh" and fresh["k3"].value == 70.0
    assert fresh["k1"].value is None
    exact = {r.request_key: r.state for r in catalog.response_freshness(resp, as_of="2024-01-01 12:00:00",
                                                                         ttl_h=1).collect()}
    assert exact["k1"] == "fresh"  # exactly one hour old is fresh
