"""Moist thermodynamics as column expressions (temperatures in degrees C unless named _k)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondekit.constants import EPSILON, G0, KAPPA, KELVIN, MAGNUS_A, MAGNUS_B, MAGNUS_E0, RD


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_kelvin(t_c) -> Column:
    return _col(t_c) + F.lit(KELVIN)


def vapor_pressure(td_c) -> Column:
    """Vapour pressure (hPa) from dew point."""
    td = _col(td_c)
    return F.lit(MAGNUS_E0) * F.exp(F.lit(MAGNUS_A) * td / (F.lit(MAGNUS_B) + td))


def mixing_ratio(p_hpa, e_hpa) -> Column:
    """Mixing ratio (kg/kg); NULL where p equals e."""
    p, e = _col(p_hpa), _col(e_hpa)
    return F.try_divide(F.lit(EPSILON) * e, p - e)


def virtual_temperature(t_k, r) -> Column:
    return _col(t_k) * (F.lit(1.0) + F.lit(0.61) * _col(r))


def virtual_temperature_c(t_c, td_c, p_hpa) -> Column:
    """Virtual temperature (K) straight from temperature, dew point and pressure."""
    return virtual_temperature(to_kelvin(t_c), mixing_ratio(p_hpa, vapor_pressure(td_c)))


def potential_temperature(t_k, p_hpa) -> Column:
    """Potential temperature (K) referred to 1000 hPa."""
    return _col(t_k) * F.pow(F.lit(1000.0) / _col(p_hpa), F.lit(KAPPA))


def potential_temperature_c(t_c, p_hpa) -> Column:
    return potential_temperature(to_kelvin(t_c), p_hpa)


def layer_thickness(p_lower, p_upper, tv_lower, tv_upper) -> Column:
    """Hypsometric thickness (m) of the layer between two pressures."""
    tv_mean = (_col(tv_lower) + _col(tv_upper)) / F.lit(2.0)
    return F.lit(RD) * tv_mean / F.lit(G0) * F.log(_col(p_lower) / _col(p_upper))


def dewpoint_from_rh(t_c, rh_pct) -> Column:
    """Dew point (C) from temperature and humidity clipped to 0.1..100 %; NULL stays NULL."""
    rh = _col(rh_pct)
    clipped = F.when(rh < 0.1, F.lit(0.1)).when(rh > 100.0, F.lit(100.0)).otherwise(rh)
    t = _col(t_c)
    gamma = F.log(clipped / F.lit(100.0)) + F.lit(MAGNUS_A) * t / (F.lit(MAGNUS_B) + t)
    return F.lit(MAGNUS_B) * gamma / (F.lit(MAGNUS_A) - gamma)


def crossover_temperature(td_c, target_rh_pct: float) -> Column:
    """Temperature (C) at which air of dew point td reaches the target humidity."""
    e = vapor_pressure(td_c)
    big_l = F.log(e / F.lit(target_rh_pct / 100.0) / F.lit(MAGNUS_E0))
    return F.lit(MAGNUS_B) * big_l / (F.lit(MAGNUS_A) - big_l)


def lcl_temperature_k(t_k, td_k) -> Column:
    """Temperature (K) of the lifting condensation level; dew point is capped at temperature."""
    t = _col(t_k)
    td = F.least(_col(td_k), t)
    return F.lit(1.0) / (F.lit(1.0) / (td - F.lit(56.0)) + F.log(t / td) / F.lit(800.0)) + F.lit(56.0)


def lcl_pressure(p_hpa, t_k, t_lcl_k) -> Column:
    return _col(p_hpa) * F.pow(_col(t_lcl_k) / _col(t_k), F.lit(1.0 / KAPPA))
