"""Unit conversions from the forecast service's imperial units to metric.

The constants and the order of operations are fixed: values are converted
first and never rounded, so a day's mean of converted values matches a
conversion done hour by hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteospark.schemas import MEASURES

# Conversion factors: knots to metres per second, inches to millimetres, feet to metres.
KNOTS_TO_M_PER_S = 0.514444
INCHES_TO_MM = 25.4
FEET_TO_M = 0.3048


def nan_to_null(c: Column) -> Column:
    """NaN marks a missing reading just like NULL; make it NULL so aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def fahrenheit_to_celsius(c: Column) -> Column:
    return (c - 32) * 5 / 9


def knots_to_m_per_s(c: Column) -> Column:
    return c * F.lit(KNOTS_TO_M_PER_S)


def inches_to_mm(c: Column) -> Column:
    return c * F.lit(INCHES_TO_MM)


def feet_to_m(c: Column) -> Column:
    return c * F.lit(FEET_TO_M)


_CONVERTERS = {
    "F": fahrenheit_to_celsius,
    "kn": knots_to_m_per_s,
    "inch": inches_to_mm,
    "ft": feet_to_m,
    None: lambda c: c,
}


def convert(unit: str | None, c: Column) -> Column:
    return _CONVERTERS[unit](c)


def metric_columns() -> dict[str, Column]:
    """The fourteen converted columns, NaN turned to NULL before conversion."""
    return {m.metric: convert(m.unit, nan_to_null(F.col(m.source))) for m in MEASURES}
