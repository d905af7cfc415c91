"""Decoding of raw report text into typed values.

Every expression is NULL-safe and never raises under ANSI mode: malformed text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that is neither part of a decimal number (sign, digits, point, exponent) nor white space around it.
NOT_IN_NUMBERS = r"[^0-9+.eE \t\r\n-]"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
TIME_LENGTH = 19
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(text) -> Column:
    """Text to double, ignoring surrounding white space; NULL unless it is a decimal number.

    Only sign, digit, point, exponent and white-space characters are accepted, so words such as
    NaN or Infinity are not numbers, and the cast (which trims white space) rejects malformed
    arrangements. One search for any other character costs far less than taking all of them out.
    The text is referenced twice, the number once."""
    t = _col(text)
    return F.when(~t.rlike(NOT_IN_NUMBERS), t.try_cast("double"))


def sub_field(text, index: int) -> Column:
    """Sub-field ``index`` (from 0) of a comma-packed cell; NULL when absent."""
    c = _col(text)
    if index == 0:
        return F.substring_index(c, ",", 1)
    return F.get(F.split(c, ","), index)


def packed_number(text, index: int = 0, divisor: float | None = None,
                  strip_plus: bool = False) -> Column:
    """A number from a packed cell: sub-field, optional '+' removal, optional division."""
    piece = sub_field(text, index)
    if strip_plus:
        piece = F.replace(piece, F.lit("+"), F.lit(""))
    value = to_number(piece)
    if divisor is not None:
        # Divide (not multiply by 0.1) so decoded codes compare equal to their sentinels.
        value = value / F.lit(float(divisor))
    return value


def parse_time(text, fmt: str = TIME_FORMAT, length: int | None = TIME_LENGTH) -> Column:
    """Report time text to a timestamp; NULL for any other shape or an impossible date.

    The parser is strict (fixed-width fields, nothing before or after); the length check only
    skips it for text that cannot match. Text in the usual format is checked for its shape instead
    and then cast, which gives the same times at a fraction of the parser's cost."""
    c = _col(text)
    if (fmt, length) == (TIME_FORMAT, TIME_LENGTH):
        return F.when((F.length(c) == F.lit(length)) & c.rlike(TIME_SHAPE), c.try_cast("timestamp"))
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if length is None:
        return parsed
    return F.when(F.length(c) == F.lit(length), parsed)


def null_if_code(value, code: float) -> Column:
    """NULL when the value equals its missing-value code (the value is evaluated once)."""
    return F.nullif(_col(value), F.lit(float(code)))


def null_if_abs_code(value, code: float) -> Column:
    """NULL when the absolute value equals the code (coordinates use +code and -code)."""
    return F.nullif(F.nullif(_col(value), F.lit(float(code))), F.lit(-float(code)))


def decode_packed(spec: dict) -> dict[str, Column]:
    """``{out: (raw, index, divisor, strip_plus)}`` to a column map for ``withColumns``."""
    return {out: packed_number(raw, idx, div, plus) for out, (raw, idx, div, plus) in spec.items()}


def null_sentinels(spec: dict[str, float], abs_spec: dict[str, float] | None = None) -> dict[str, Column]:
    """Column map that nulls missing-value codes in place."""
    out = {c: null_if_code(c, code) for c, code in spec.items()}
    for c, code in (abs_spec or {}).items():
        out[c] = null_if_abs_code(c, code)
    return out
