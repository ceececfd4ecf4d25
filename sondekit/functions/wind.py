"""Wind conversions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wind_u(speed, dir_deg) -> Column:
    """Eastward component of a wind blowing from dir_deg."""
    return -_col(speed) * F.sin(F.radians(_col(dir_deg)))


def wind_v(speed, dir_deg) -> Column:
    """Northward component of a wind blowing from dir_deg."""
    return -_col(speed) * F.cos(F.radians(_col(dir_deg)))


def wind_speed(u, v) -> Column:
    return F.hypot(_col(u), _col(v))


def wind_direction(u, v) -> Column:
    """Direction the wind blows from, in [0, 360); a calm wind gives 0."""
    uu, vv = _col(u), _col(v)
    raw = _wrap360(F.lit(270.0) - F.degrees(F.atan2(vv, uu)))
    return F.when(F.hypot(uu, vv) == 0.0, F.lit(0.0)).otherwise(raw)


def normalize_direction(speed, dir_deg) -> Column:
    """Direction mod 360 in [0, 360); calm gives 0."""
    return F.when(_col(speed) == 0.0, F.lit(0.0)).otherwise(_wrap360(_col(dir_deg)))


def _wrap360(x: Column) -> Column:
    """x mod 360 in [0, 360); a tiny negative input must not round up to 360."""
    m = F.pmod(x, F.lit(360.0))
    return F.when(m >= 360.0, m - F.lit(360.0)).otherwise(m)
