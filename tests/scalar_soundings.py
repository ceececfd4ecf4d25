"""Plain-Python versions of the forecast profile and diagnostics rules, for differential tests.

Written straight from the rules, one sounding at a time with loops, so they
share no code with the Spark operators they check.
"""

from __future__ import annotations

import math
from collections import defaultdict

A, B, E0 = 17.625, 243.04, 6.1094


def usable(v):
    return v is not None and not math.isnan(v) and not math.isinf(v) and v > -1000.0


def finite(v):
    return v is not None and not math.isnan(v) and not math.isinf(v)


def virtual_temp(t, td, p):
    e = E0 * math.exp(A * td / (B + td))
    r = 0.622 * e / (p - e)
    return (t + 273.15) * (1 + 0.61 * r)


def forecast_profiles(rows):
    """rows: dicts of model_samples.  Returns {sounding key: [level dicts, surface first]}."""
    latest = {}
    for r in rows:
        k = (r["run_id"], r["site_id"], r["model"], r["init_time"], r["valid_time"], r["pressure_hpa"], r["variable"])
        rank = (r["fetched_at"], -r["sample_id"])
        if k not in latest or rank > latest[k][0]:
            latest[k] = (rank, r["value"])
    cells = defaultdict(dict)
    for (run, site, model, init, valid, p, var), (_, v) in latest.items():
        cells[(run, site, model, init, valid, p)][var] = v if usable(v) else None
    soundings = defaultdict(list)
    terrain = {}
    for (run, site, model, init, valid, p), vals in cells.items():
        key = (run, site, model, init, valid)
        if p is None:
            terrain[key] = vals.get("GZ")
            continue
        tt, depr, ws, wd = (vals.get(x) for x in ("TT", "DEPR", "WSPD", "WDIR"))
        if None in (tt, depr, ws, wd):
            continue
        td = tt - depr
        if td > tt + 0.1:
            continue
        direction = 0.0 if ws == 0 else wd % 360.0
        soundings[key].append({"pressure_hpa": p, "temp_c": tt, "dewpoint_c": td, "wind_speed_ms": ws,
                               "wind_dir_deg": direction})
    first_valid = {}
    for key in soundings:
        run_key = key[:4]
        first_valid[run_key] = min(first_valid.get(run_key, key[4]), key[4])
    out = {}
    for key, levels in soundings.items():
        levels.sort(key=lambda lv: -lv["pressure_hpa"])
        z = 0.0
        for i, lv in enumerate(levels):
            if i > 0:
                prev = levels[i - 1]
                tv0 = virtual_temp(prev["temp_c"], prev["dewpoint_c"], prev["pressure_hpa"])
                tv1 = virtual_temp(lv["temp_c"], lv["dewpoint_c"], lv["pressure_hpa"])
                z += 287.05 * (tv0 + tv1) / 2 / 9.80665 * math.log(prev["pressure_hpa"] / lv["pressure_hpa"])
            lv["height_m"] = z
            lv["surface_elev_m"] = terrain.get(key)
            lv["forecast_hour"] = int((key[4] - first_valid[key[:4]]).total_seconds() // 3600)
        out[key] = levels
    return out


def theta(t_c, p):
    return (t_c + 273.15) * (1000.0 / p) ** 0.2854


def crossover(td, rh):
    e = E0 * math.exp(A * td / (B + td))
    big_l = math.log(e / (rh / 100.0) / E0)
    return B * big_l / (A - big_l)


def diagnostics(levels):
    """Boundary-layer diagnostics of one sounding (levels ordered surface first)."""
    n = len(levels)
    th = [theta(lv["temp_c"], lv["pressure_hpa"]) for lv in levels]
    z = [lv["height_m"] for lv in levels]
    t = [lv["temp_c"] for lv in levels]
    base = None
    for i in range(n - 1):
        if t[i + 1] > t[i] and z[i + 1] > z[i] and z[i] <= 2000.0:
            base = i
            break
    top = None
    if base is not None:
        for j in range(base + 1, n):
            if not (j + 1 < n and t[j + 1] > t[j]):
                top = j
                break
    mix = max((z[i] for i in range(n) if th[i] - th[0] <= 1.0), default=None)
    limit = max(mix, 1.0)
    winds = [lv["wind_speed_ms"] for lv in levels if lv["height_m"] <= limit]
    transport = sum(winds) / len(winds) if winds else None
    warming = th[top] - th[0] if base is not None else None
    w850 = next((lv["wind_speed_ms"] for lv in levels if lv["pressure_hpa"] == 850), None)
    has850 = any(lv["pressure_hpa"] == 850 for lv in levels)
    if not has850:
        cls = "no_850"
    elif warming is not None and warming <= 3.0 and w850 is not None and w850 >= 10.0:
        cls = "plausible"
    elif warming is not None and warming > 5.0:
        cls = "strong_inversion"
    else:
        cls = "limited"
    return {
        "inv_base_m": z[base] if base is not None else None,
        "inv_top_m": z[top] if base is not None else None,
        "inv_strength_c": t[top] - t[base] if base is not None else None,
        "warming_c": warming,
        "mixing_height_m": mix,
        "transport_wind_ms": transport,
        "ventilation_index": mix * transport if transport is not None else None,
        "crossover_50_c": crossover(levels[0]["dewpoint_c"], 50),
        "crossover_30_c": crossover(levels[0]["dewpoint_c"], 30),
        "wind_850_ms": w850,
        "mixdown_class": cls,
    }
