"""Periodic encodings: angles and calendar parts as sine and cosine pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def angle_sin_cos(degrees) -> tuple[Column, Column]:
    """Sine and cosine of an angle given in degrees."""
    r = F.radians(_col(degrees))
    return F.sin(r), F.cos(r)


def cyclic_sin_cos(value, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period``."""
    a = F.lit(2.0) * F.pi() * _col(value) / F.lit(float(period))
    return F.sin(a), F.cos(a)


def calendar_parts(ts) -> dict[str, Column]:
    """Year, month, day of month, hour and minute of a timestamp, in the session zone."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
    }


def cyclic_features(ts, periods: dict[str, float]) -> dict[str, Column]:
    """``<part>_sin`` and ``<part>_cos`` for each calendar part with a period."""
    parts = calendar_parts(ts)
    out = {}
    for name, period in periods.items():
        s, c = cyclic_sin_cos(parts[name], period)
        out[f"{name}_sin"] = s
        out[f"{name}_cos"] = c
    return out
