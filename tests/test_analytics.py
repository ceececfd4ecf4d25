"""Reports over diagnostics and samples, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

from sondekit.plans import analytics, forecast
from tests.shuffles import shuffled

SUMMARY = ("run_id long, site_id string, model string, init_time timestamp, valid_time timestamp, "
           "mixing_height_m double, transport_wind_ms double, ventilation_index double, inv_base_m double, "
           "mixdown_class string")
T0 = datetime(2024, 1, 1)


def _summary_rows():
    # Made-up diagnostics: site S sampled by two models, one valid time covered by two runs of RDPS.
    h = lambda n: T0 + timedelta(hours=n)
    return [
        (1, "S", "RDPS", T0, h(6), 500.0, 4.0, 2000.0, None, "limited"),
        (2, "S", "RDPS", h(6), h(6), 800.0, 5.0, 4000.0, 10.0, "plausible"),    # later init wins
        (3, "S", "GDPS", T0, h(6), 900.0, 2.0, 1800.0, None, "plausible"),
        (3, "S", "GDPS", T0, h(30), 100.0, 1.0, 100.0, 0.0, "strong_inversion"),
        (4, "P", "HRDPS", T0, h(6), 0.0, 1.0, 0.0, None, "no_850"),
    ]


def test_site_daily_ventilation_uses_latest_run(spark):
    df = spark.createDataFrame(_summary_rows(), SUMMARY)
    got = {(r.site_id, r.model, r.valid_date.day): r for r in analytics.site_daily_ventilation(df).collect()}
    s = got[("S", "RDPS", 1)]
    assert (s.soundings, s.min_vi, s.max_vi, s.inversion_share) == (1, 4000.0, 4000.0, 1.0)
    g = got[("S", "GDPS", 1)]
    assert g.soundings == 1 and g.inversion_share == 0.0


def test_model_intercomparison(spark):
    df = spark.createDataFrame(_summary_rows(), SUMMARY)
    rows = analytics.model_intercomparison(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.site_id, r.models, r.mix_min_m, r.mix_max_m, r.wind_min_ms, r.wind_max_ms, r.classes_agree) == \
        ("S", 2, 800.0, 900.0, 2.0, 5.0, True)


def test_mixdown_class_counts_shares(spark):
    df = spark.createDataFrame(_summary_rows(), SUMMARY)
    got = {(r.model, r.lead_h, r.mixdown_class): (r.soundings, r.share)
           for r in analytics.mixdown_class_counts(df).collect()}
    assert got[("RDPS", 6, "limited")] == (1, 1.0)
    assert got[("RDPS", 0, "plausible")] == (1, 1.0)
    assert got[("GDPS", 30, "strong_inversion")] == (1, 1.0)


def test_reports_against_brute_force(spark, small_dir):
    from sondekit.sources.tables import read_table
    samples = read_table(spark, small_dir, "model_samples")
    rows = samples.collect()
    # Distinct sites per model and day: the estimate is within 5 % of the exact count.
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in rows:
        exact[(r.model, r.valid_time.date())].add(r.site_id)
        counts[(r.model, r.valid_time.date())] += 1
    for r in analytics.distinct_sites_daily(samples).collect():
        n = len(exact[(r.model, r.valid_date)])
        assert abs(r.sites - n) <= max(1, 0.05 * n)
        assert r.rows == counts[(r.model, r.valid_date)]
    # Mixing-height percentiles: each value lies within 1 % of the group size of its exact rank.
    summary = forecast.summary_from(spark, small_dir)
    groups = defaultdict(list)
    for r in summary.collect():
        lead = int((r.valid_time - r.init_time).total_seconds() // 3600)
        groups[(r.model, lead)].append(r.mixing_height_m)
    for r in analytics.mixing_height_percentiles(summary).collect():
        values = sorted(groups[(r.model, r.lead_h)])
        assert r.n == len(values)
        for q, got in ((0.1, r.p10_m), (0.5, r.p50_m), (0.9, r.p90_m)):
            rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - rank) for k in ranks) <= max(1, 0.01 * len(values))


def test_late_audit_counts_all_copies(spark):
    schema = ("sample_id long, run_id long, site_id string, model string, init_time timestamp, "
              "valid_time timestamp, variable string, pressure_hpa int, lat double, lon double, value double, "
              "fetched_at timestamp")
    late = T0 + timedelta(hours=30)
    rows = [(1, 7, "S", "RDPS", T0, T0, "TT", 850, 0.0, 0.0, 1.0, late),
            (2, 7, "S", "RDPS", T0, T0, "TT", 850, 0.0, 0.0, 1.0, late + timedelta(hours=1)),
            (3, 7, "S", "RDPS", T0, T0, "GZ", None, 0.0, 0.0, 1.0, late),
            (4, 7, "S", "RDPS", T0, T0, "GZ", None, 0.0, 0.0, 1.0, late),
            (5, 7, "S", "RDPS", T0, T0, "DEPR", 850, 0.0, 0.0, 1.0, late),
            (6, 8, "S", "RDPS", T0, T0, "TT", 850, 0.0, 0.0, 1.0, T0 + timedelta(hours=2))]
    got = analytics.late_sample_audit(spark.createDataFrame(rows, schema)).collect()
    assert [(r.run_id, r.delay_h, r.refetched) for r in got] == [(7, 30.0, 4)]
    assert got[0].last_fetch == late + timedelta(hours=1)


def test_late_audit_moves_only_samples_that_landed_late(spark):
    samples = spark.range(20_000).selectExpr(
        "id % 20 AS run_id", "'S' AS site_id", "'RDPS' AS model", "timestamp '2024-01-01' AS init_time",
        "timestamp '2024-01-01' + make_interval(0, 0, 0, 0, int(id / 20)) AS valid_time", "'TT' AS variable", "850 AS pressure_hpa",
        "timestamp '2024-01-01' + make_interval(0, 0, 0, 0, if(id % 20 = 0, 30, 2)) AS fetched_at")
    audit = analytics.late_sample_audit(samples)
    assert shuffled(audit) < 2_000
    assert [(r.run_id, r.delay_h, r.refetched) for r in audit.collect()] == [(0, 30.0, 0)]


def test_late_audit_of_odd_runs(spark):
    schema = ("run_id long, site_id string, model string, init_time timestamp, valid_time timestamp, variable string, "
              "pressure_hpa int, fetched_at timestamp")
    row = lambda run, landed, init=T0, variable="TT": (
        run, "S", None, init, None, variable, None, None if landed is None else T0 + timedelta(hours=landed))
    rows = [row(None, 40), row(None, 25), row(None, 25, variable=None),    # samples without a run are one run
            row(1, 24), row(1, 90), row(1, 90),                            # in time by a hair, whatever follows
            row(2, None), row(2, 30),                                      # one sample has no landing time
            row(3, None), row(4, 30, init=None)]                           # nothing to tell the delay from
    found = {r.run_id: (r.delay_h, r.refetched) for r in analytics.late_sample_audit(spark.createDataFrame(rows, schema)).collect()}
    assert found == {None: (25.0, 2), 2: (30.0, 2)}
    assert analytics.late_sample_audit(spark.createDataFrame([], schema)).count() == 0


def test_distinct_sites_stay_within_five_percent_in_every_group(spark):
    samples = spark.range(1_500_000).selectExpr("concat('m', id % 1500) AS model", "timestamp '2024-01-01' AS valid_time",
                                                "concat('site ', id) AS site_id")
    off = analytics.distinct_sites_daily(samples).selectExpr("max(abs(sites - 1000)) AS worst").first()["worst"]
    assert off <= 50


def test_inversion_periods_follow_each_other_without_a_gap(spark):
    # Hours with an inversion (True) or without; each starts a run of its own, and an older run says otherwise.
    hours = {0: True, 3: True, 6: False, 9: True, 15: True, 18: True, 21: True, 48: False, 51: True}
    schema = ("run_id long, site_id string, model string, init_time timestamp, valid_time timestamp, inv_base_m double, "
              "inv_strength_c double, warming_c double, ventilation_index double")
    row = lambda run, h, capped: (run, "A", "RDPS", T0 + timedelta(hours=run), T0 + timedelta(hours=h), 10.0 if capped else None,
                                  float(h) if capped else None, 1.0, 100.0 - h)
    rows = [row(2, h, capped) for h, capped in hours.items()] + [row(1, h, not capped) for h, capped in hours.items()]
    found = analytics.inversion_periods(spark.createDataFrame(rows, schema)).orderBy("first_valid_time").collect()
    at = lambda t: None if t is None else int((t - T0).total_seconds() // 3600)
    assert [(at(r.first_valid_time), at(r.last_valid_time), at(r.breakup_time), r.soundings, r.max_strength_c, r.min_ventilation_index)
            for r in found] == [(0, 3, 6, 2, 3.0, 97.0), (9, 9, None, 1, 9.0, 91.0), (15, 21, None, 3, 21.0, 79.0), (51, 51, None, 1, 51.0, 49.0)]
