"""Text-to-number coercion and missing-value rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondekit.constants import NODATA_FLOOR

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Trimmed text that is a decimal number becomes a double; anything else is NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(c) -> Column:
    """True for a number that is not NULL, NaN or infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def cube_value(c) -> Column:
    """Cube rule: only finite values above the nodata floor are kept."""
    x = _col(c)
    return F.when(is_finite(x) & (x > F.lit(NODATA_FLOOR)), x)


def raster_value(c) -> Column:
    """Raster rule: values below the nodata floor or NaN are missing; the floor itself is kept."""
    x = _col(c)
    return F.when(~F.isnan(x) & (x >= F.lit(NODATA_FLOOR)), x)


def sample_value(c) -> Column:
    """Point-sample rule: NULL, NaN and values at or below the floor are missing."""
    x = _col(c)
    return F.when(~F.isnan(x) & (x > F.lit(NODATA_FLOOR)), x)


def half_even_long(c) -> Column:
    """Round half to even and cast to a long."""
    return F.rint(_col(c)).cast("long")


def latest_first_order(time_col: str = "fetched_at", id_col: str = "sample_id",
                       smaller_id_first: bool = True) -> Column:
    """One fixed-width ordering key: later ``time_col`` ranks higher, then the smaller (or larger) ``id_col``.

    Microseconds since the epoch times 10^20, minus (or plus) the id, as
    decimal(38,0): the same order as ``struct(time, -id)`` (or
    ``struct(time, id)``) for any long id, but a fixed-width value, so
    ``max_by`` over it plans as a hash aggregate (combined on the map side)
    instead of a sort-based one.
    """
    micros = F.unix_micros(F.col(time_col)).cast("decimal(38,0)")
    scaled = micros * F.lit(Decimal(10) ** 20).cast("decimal(21,0)")
    ident = F.col(id_col).cast("decimal(20,0)")
    return scaled - ident if smaller_id_first else scaled + ident
