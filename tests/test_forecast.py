"""Forecast soundings and their diagnostics against the plain-Python rules."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sondekit.plans import analytics, forecast
from sondekit.constants import FORECAST_KEY

from . import scalar_soundings as scalar

DIAG_COLUMNS = ("inv_base_m", "inv_top_m", "inv_strength_c", "warming_c", "mixing_height_m", "transport_wind_ms",
                "ventilation_index", "crossover_50_c", "crossover_30_c", "wind_850_ms", "mixdown_class")


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str):
        return a == b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _samples(path):
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        for c in ("init_time", "valid_time", "fetched_at"):
            r[c] = r[c].replace(tzinfo=None) if r[c] is not None else None
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_and_summary_match_scalar_rules(spark, data_root, folder):
    base = str(data_root / folder)
    rows = _samples(f"{base}/model_samples.parquet")
    expected = scalar.forecast_profiles(rows)
    profiles = forecast.profiles_from(spark, base)
    got = {}
    for r in profiles.collect():
        key = tuple(r[c] for c in FORECAST_KEY)
        got.setdefault(key, []).append(r.asDict())
    assert set(got) == set(expected)
    for key, levels in expected.items():
        mine = sorted(got[key], key=lambda lv: -lv["pressure_hpa"])
        assert len(mine) == len(levels)
        for a, b in zip(mine, levels):
            for c in ("pressure_hpa", "temp_c", "dewpoint_c", "wind_speed_ms", "wind_dir_deg", "height_m",
                      "surface_elev_m", "forecast_hour"):
                assert close(a[c], b[c]), (key, c, a[c], b[c])
    summary = {tuple(r[c] for c in FORECAST_KEY): r.asDict() for r in forecast.summary(profiles).collect()}
    assert set(summary) == set(expected)
    for key, levels in expected.items():
        want = scalar.diagnostics(levels)
        for c in DIAG_COLUMNS:
            assert close(summary[key][c], want[c]), (key, c, summary[key][c], want[c])


def _sounding(spark, levels, valid=datetime(2024, 1, 2, 0)):
    """Samples of one sounding from (pressure, T, depression, speed, direction) tuples."""
    rows, sid = [], 0
    init = datetime(2024, 1, 2, 0)
    for p, t, d, s, w in levels:
        for var, v in (("TT", t), ("DEPR", d), ("WSPD", s), ("WDIR", w)):
            sid += 1
            rows.append((sid, 1, "TEST", "RDPS", init, valid, var, p, 50.0, -100.0, v, init + timedelta(hours=1)))
    schema = ("sample_id long, run_id long, site_id string, model string, init_time timestamp, "
              "valid_time timestamp, variable string, pressure_hpa int, lat double, lon double, value double, "
              "fetched_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_inversion_text_and_classes(spark):
    # A surface inversion 1000 -> 925 hPa, then cooling; strong wind at 850 hPa.
    samples = _sounding(spark, [(1000, -10.0, 2.0, 3.0, 200.0), (925, -4.0, 3.0, 6.0, 210.0),
                                (850, -6.0, 3.0, 12.0, 220.0), (700, -14.0, 5.0, 20.0, 230.0)])
    row = forecast.summary(forecast.forecast_profiles(samples)).first()
    assert row.inv_base_m == 0.0
    assert row.inv_strength_c == pytest.approx(6.0)
    assert row.inversion_text.startswith("Inversion: base ~0 m, top ~")
    assert row.mixdown_class == "strong_inversion"


def test_no_850_and_no_inversion(spark):
    samples = _sounding(spark, [(1000, 5.0, 2.0, 3.0, 200.0), (925, 0.0, 3.0, 6.0, 210.0),
                                (700, -10.0, 5.0, 20.0, 230.0)])
    row = forecast.summary(forecast.forecast_profiles(samples)).first()
    assert row.inv_base_m is None and row.warming_c is None
    assert row.mixdown_class == "no_850"
    assert row.inversion_text == "No inversion detected within 2 km AGL."


def test_quality_control_rejects_in_order(spark):
    # Made-up levels: one supersaturated (depression -0.5), one with missing wind, one good.
    samples = _sounding(spark, [(1000, 5.0, -0.5, 3.0, 200.0), (925, 0.0, 1.0, None, 210.0),
                                (850, -2.0, 1.0, 4.0, 370.0)])
    rejects = {r.pressure_hpa: r.reject_reason for r in forecast.level_quality_control(samples).collect()}
    assert rejects == {1000: "supersaturated", 925: "bad_wind", 850: None}
    prof = forecast.forecast_profiles(samples).collect()
    assert [r.pressure_hpa for r in prof] == [850]
    assert prof[0].wind_dir_deg == pytest.approx(10.0)
    assert prof[0].height_m == 0.0


def test_summary_plans_one_exchange_per_sounding_grain(spark, small_dir):
    plan = forecast.summary_from(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # One exchange of the samples by run; the sample aggregate, every later window and the
    # per-sounding aggregate reuse the run partitioning.
    assert plan.count("Exchange hashpartitioning") == 1, plan


# Jobs that start from samples landed in no order.
SAMPLE_JOBS = [
    forecast.run_forecast_profiles,
    forecast.run_profile_export,
    forecast.run_boundary_layer_summary,
    forecast.run_crossover_temperatures,
    forecast.run_detect_inversions,
    forecast.run_forecast_band_filter,
    forecast.run_forecast_lead_hours,
    forecast.run_hodograph_series,
    forecast.run_level_quality_control,
    forecast.run_level_rejects,
    forecast.run_lifting_condensation_level,
    forecast.run_mixdown_class,
    analytics.run_mixdown_class_counts,
    analytics.run_model_intercomparison,
    forecast.run_moisture_stability_columns,
    forecast.run_parcel_profile,
    forecast.run_sample_assembly,
    analytics.run_site_daily_ventilation,
    forecast.run_sounding_products,
    forecast.run_wind_components,
]


@pytest.mark.parametrize("job", SAMPLE_JOBS, ids=lambda job: job.__name__)
def test_samples_meet_before_they_are_aggregated(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Below the exchange nearest the table a task would hold one wide entry per sample it reads.
    before_exchange = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "Scan parquet" in before_exchange or "FileScan" in before_exchange, plan
    assert "Aggregate" not in before_exchange, plan


def test_lead_hours_from_first_step(spark):
    samples = _sounding(spark, [(1000, 5.0, 2.0, 3.0, 200.0)], valid=datetime(2024, 1, 2, 6))
    later = _sounding(spark, [(1000, 4.0, 2.0, 3.0, 200.0)], valid=datetime(2024, 1, 2, 9))
    prof = forecast.forecast_profiles(samples.unionByName(later))
    hours = sorted(r.forecast_hour for r in prof.collect())
    assert hours == [0, 3]
    leads = {r.valid_time.hour: (r.lead_first_h, r.lead_init_h) for r in forecast.lead_hours(prof).collect()}
    assert leads == {6: (0, 6), 9: (3, 9)}


def test_parcel_is_dry_below_lcl_and_saturated_above(spark):
    samples = _sounding(spark, [(1000, 20.0, 5.0, 3.0, 200.0), (900, 12.0, 5.0, 6.0, 210.0),
                                (700, 0.0, 5.0, 12.0, 220.0), (500, -15.0, 5.0, 20.0, 230.0)])
    prof = forecast.forecast_profiles(samples)
    lcl = forecast.lifting_condensation(prof).first()
    assert 800 < lcl.lcl_pressure_hpa < 1000
    parcel = {r.pressure_hpa: r.parcel_temp_c for r in forecast.parcel_profile(prof).collect()}
    assert parcel[1000] == pytest.approx(20.0)
    assert parcel[900] == pytest.approx((293.15 * (900 / 1000) ** 0.2854) - 273.15, abs=1e-9) \
        if 900 >= lcl.lcl_pressure_hpa else parcel[900] < 20.0
    # Saturated ascent cools more slowly than dry ascent.
    dry_500 = 293.15 * (500 / 1000) ** 0.2854 - 273.15
    assert parcel[500] > dry_500
    assert parcel[500] < parcel[700] < parcel[1000]


def test_site_ids_keep_timestamps_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    now = datetime(2024, 1, 1, tzinfo=timezone.utc)
    assert spark.createDataFrame([(now,)], "t timestamp").select(F.hour("t")).first()[0] == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_agree_with_row_level_operators(spark, data_root, folder):
    """The nested barbs, height labels and hodograph equal the row-level jobs over the same levels."""
    profiles = forecast.profiles_from(spark, str(data_root / folder))
    levels = profiles.where(F.col("height_m") > 0)
    K = list(FORECAST_KEY)
    key = lambda r: tuple(r[c] for c in K)
    products = {key(r): r for r in forecast.sounding_products(profiles).collect()}
    assert len(products) == levels.select(*K).distinct().count()

    barbs = {}
    for r in forecast.resample_winds(levels).collect():
        barbs.setdefault(key(r), []).append((r["pressure_hpa"], r["wind_speed_kmh"], r["wind_dir_deg"]))
    heights = {}
    for r in forecast.interpolate_heights(levels, K, forecast.HEIGHT_TARGET_LEVELS).collect():
        heights.setdefault(key(r), []).append((r["target_hpa"], r["height_m"]))
    hodo = {}
    for r in forecast.hodograph(levels).collect():
        hodo.setdefault(key(r), []).append((r["pressure_hpa"], r["height_m"], r["u_kmh"], r["v_kmh"]))

    def same(a, b):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            assert all(close(u, v) for u, v in zip(x, y)), (x, y)

    for k, row in products.items():
        got_barbs = sorted(((b["pressure_hpa"], b["wind_speed_kmh"], b["wind_dir_deg"]) for b in row["barbs"]),
                           key=lambda t: -t[0])
        same(got_barbs, sorted(barbs.get(k, []), key=lambda t: -t[0]))
        same([(h["target_hpa"], h["height_m"]) for h in row["height_labels"]], sorted(heights.get(k, [])))
        got_hodo = [(h["pressure_hpa"], h["height_m"], h["u_kmh"], h["v_kmh"]) for h in row["hodograph"]]
        same(got_hodo, sorted(hodo.get(k, []), key=lambda t: -t[0]))
        assert [lv["pressure_hpa"] for lv in row["levels"]] == sorted((lv["pressure_hpa"] for lv in row["levels"]),
                                                                      reverse=True)


def test_inversion_text_rounds_the_stored_value(spark):
    """Values whose decimal form ends in 5 round by their stored binary value, like printf-style formatting."""
    from sondekit.operators.diagnostics import NO_INVERSION_TEXT, inversion_text
    rows = [(1234.5, 1999.96, 0.35, -0.04), (2.5, 12345.65, 0.15, 0.05), (None, None, None, None)]
    df = spark.createDataFrame(rows, "inv_base_m double, inv_top_m double, inv_strength_c double, warming_c double")
    got = [r[0] for r in df.select(inversion_text()).collect()]
    want = [("Inversion: base ~{:.0f} m, top ~{:.0f} m; strength ΔT ≈ {:.1f} °C. "
             "Estimated surface warming to break to top ≈ {:.1f} °C.").format(*r) for r in rows[:2]]
    assert got == want + [NO_INVERSION_TEXT]


def _moist_rate(t_k, p_hpa):
    t_c = t_k - 273.15
    es = 6.1094 * math.exp(17.625 * t_c / (243.04 + t_c))
    rs = 0.622 * es / (p_hpa - es)
    return (287.05 * t_k + 2.501e6 * rs) / (1005.7 + 0.622 * 2.501e6 ** 2 * rs / (287.05 * t_k * t_k))


def _fine_moist_adiabat(p0, t0_k, p1, steps=1000):
    """Saturated ascent from (p0, t0) to p1: RK4 in ln p with many more steps than the job uses."""
    x, t = math.log(p0), t0_k
    h = (math.log(p1) - x) / steps
    for _ in range(steps):
        k1 = _moist_rate(t, math.exp(x))
        k2 = _moist_rate(t + h / 2 * k1, math.exp(x + h / 2))
        k3 = _moist_rate(t + h / 2 * k2, math.exp(x + h / 2))
        k4 = _moist_rate(t + h * k3, math.exp(x + h))
        t += h / 6 * (k1 + 2 * k2 + 2 * k3 + k4)
        x += h
    return t


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parcel_within_a_millikelvin_of_a_fine_integration(spark, data_root, folder):
    profiles = forecast.profiles_from(spark, str(data_root / folder))
    key = lambda r: tuple(r[c] for c in FORECAST_KEY)
    surface = {}
    for r in profiles.collect():
        k = key(r)
        if k not in surface or r.pressure_hpa > surface[k][0]:
            surface[k] = (r.pressure_hpa, r.temp_c + 273.15)
    lcl = {key(r): (r.lcl_pressure_hpa, r.lcl_temp_c + 273.15) for r in forecast.lifting_condensation(profiles).collect()}
    worst, moist = 0.0, 0
    for r in forecast.parcel_profile(profiles).collect():
        k = key(r)
        p_s, t_s = surface[k]
        p_lcl, t_lcl = lcl[k]
        if r.pressure_hpa >= p_lcl:
            want = t_s * (r.pressure_hpa / p_s) ** 0.2854
        else:
            want = _fine_moist_adiabat(p_lcl, t_lcl, float(r.pressure_hpa))
            moist += 1
        worst = max(worst, abs(r.parcel_temp_c + 273.15 - want))
    assert moist > 0 and worst < 1e-3, (moist, worst)
