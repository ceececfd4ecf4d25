"""Grid and tile sampling on small made-up cubes and tiles."""

from __future__ import annotations

import random
from datetime import datetime

from sondekit.plans import grids

CELLS = ("cube_id long, model string, init_time timestamp, valid_time timestamp, variable string, "
         "pressure_hpa double, lat double, lon double, value double")
STATIONS = ("line_no long, lat double, lon double, elev_m int, rdps_elev_m int, name string, country string, "
            "prov string, upperair_obs string, iata_code string, wmo_id int")
T = datetime(2024, 1, 1)


def _cube(cube_id, lats, lons, levels, value):
    return [(cube_id, "RDPS", T, T, "TT", float(p), la, lo, value(p, la, lo)) for p in levels for la in lats
            for lo in lons]


def test_station_sampling_snaps_each_axis_with_ties_to_larger(spark):
    rows = _cube(1, [50.0, 50.5], [-100.0, -99.5], [1000, 850], lambda p, la, lo: p + la + lo)
    rows += _cube(2, [40.0, 40.1], [-90.0, -89.9], [1000], lambda p, la, lo: 1.0)   # covers nobody
    rows.append(rows[0])  # an exact copy of a cell
    cells = spark.createDataFrame(rows, CELLS)
    stations = spark.createDataFrame([
        (2, 50.25, -99.75, 1, 1, "tie", "ca", "AB", None, "AAAA", None),     # exactly between: larger wins
        (3, 50.0, -100.0, 1, 1, "corner", "ca", "AB", None, "BBBB", None),   # on the edge: covered
        (4, 50.6, -99.9, 1, 1, "outside", "ca", "AB", None, "CCCC", None),
    ], STATIONS)
    got = {(r.line_no, r.pressure_hpa): (r.grid_lat, r.grid_lon, r.value)
           for r in grids.grid_station_sampling(cells, stations).collect()}
    assert set(got) == {(2, 1000.0), (2, 850.0), (3, 1000.0), (3, 850.0)}
    assert got[(2, 850.0)] == (50.5, -99.5, 850.0 + 50.5 - 99.5)
    assert got[(3, 1000.0)][:2] == (50.0, -100.0)



def test_station_sampling_matches_brute_force_nearest(spark):
    """Random made-up cubes with uneven axes, overlapping extents, copies, and points on midpoints and edges."""
    rng = random.Random(7)
    rows, cubes = [], {}
    for cube_id in range(1, 6):
        lat0, lon0 = rng.choice([45.0, 45.5, 46.0]), rng.choice([-76.0, -75.5, -75.0])
        lats = sorted({round(lat0 + rng.choice([0.0, 0.25, 0.5, 0.75, 1.0, 1.5]), 2) for _ in range(5)})
        lons = sorted({round(lon0 + rng.choice([0.0, 0.25, 0.5, 1.0, 1.25]), 2) for _ in range(5)})
        levels = [1000, 850, 500][: rng.randint(1, 3)]
        cubes[cube_id] = (lats, lons, levels)
        rows += _cube(cube_id, lats, lons, levels, lambda p, la, lo: round(p + 10 * la + lo, 6))
    rows += rows[:7]  # exact copies of some cells
    cells = spark.createDataFrame(rows, CELLS)
    points = []
    for line_no in range(1, 120):
        lats, lons, _ = cubes[rng.randint(1, 5)]
        pick = lambda axis: rng.choice([rng.choice(axis), (axis[0] + axis[-1]) / 2,
                                        rng.uniform(axis[0] - 0.3, axis[-1] + 0.3)])
        points.append((line_no, pick(lats), pick(lons), 1, 1, "p", "ca", "ON", None, f"S{line_no:03d}", None))
    stations = spark.createDataFrame(points, STATIONS)

    def nearest(axis, x):
        return min(axis, key=lambda v: (abs(v - x), -v))

    want = set()
    for line_no, lat, lon, *_ in points:
        for cube_id, (lats, lons, levels) in cubes.items():
            if lats[0] <= lat <= lats[-1] and lons[0] <= lon <= lons[-1]:
                gl, gn = nearest(lats, lat), nearest(lons, lon)
                for p in levels:
                    want.add((line_no, cube_id, float(p), gl, gn, round(p + 10 * gl + gn, 6)))
    got = {(r.line_no, r.cube_id, r.pressure_hpa, r.grid_lat, r.grid_lon, r.value)
           for r in grids.grid_station_sampling(cells, stations).collect()}
    assert want and got == want

def test_level_nearest_leaves_gap_on_bad_value(spark):
    rows = [(1, "GDPS", T, T, "TT", 1000.0, 1.0, 2.0, 5.0), (1, "GDPS", T, T, "TT", 950.0, 1.0, 2.0, -9999.0),
            (1, "GDPS", T, T, "TT", 900.0, 1.0, 2.0, 7.0)]
    cells = spark.createDataFrame(rows, CELLS)
    got = {r.requested_hpa: (r.source_hpa, r.value)
           for r in grids.level_nearest_sampling(cells, levels=(975, 925, 950, 100)).collect()}
    assert got[975] == (1000.0, 5.0)      # tie between 1000 and 950: larger pressure
    assert got[925] == (950.0, None)      # tie goes to 950, whose value is nodata
    assert got[950] == (950.0, None)
    assert got[100] == (900.0, 7.0)


def test_raster_centre_pixel_clamped(spark):
    schema = ("tile_id long, layer string, valid_time timestamp, "
              "bbox struct<south:double,west:double,north:double,east:double>, pixels array<array<double>>")
    full = [[float(r * 100 + c) for c in range(50)] for r in range(50)]
    small = [[1.0, 2.0], [3.0, -1000.0]]
    nodata = [[-9999.0]]
    tiles = spark.createDataFrame([(1, "L", T, (10.0, 20.0, 11.0, 21.0), full),
                                   (2, "L", T, (10.0, 20.0, 11.0, 21.0), small),
                                   (3, "L", T, (10.0, 20.0, 11.0, 21.0), nodata)], schema)
    got = {r.tile_id: (r.row_idx, r.col_idx, r.value) for r in grids.raster_point_sampling(tiles).collect()}
    assert got[1] == (25, 25, 2525.0)
    assert got[2] == (1, 1, -1000.0)   # exactly -1000 is kept by the raster rule
    assert got[3] == (0, 0, None)


def test_prefer_source_never_mixes(spark):
    keys = ["site_id", "model", "init_time", "valid_time"]
    schema = "site_id string, model string, init_time timestamp, valid_time timestamp, variable string, " \
             "pressure_hpa int, value double"
    column = spark.createDataFrame([("A", "RDPS", T, T, "TT", 850, 1.0)], schema)
    level = spark.createDataFrame([("A", "RDPS", T, T, "TT", 700, 2.0), ("B", "RDPS", T, T, "TT", 850, 3.0)], schema)
    got = sorted((r.site_id, r.pressure_hpa, r.source) for r in grids.prefer_source(column, level, keys).collect())
    assert got == [("A", 850, "column"), ("B", 850, "level")]
