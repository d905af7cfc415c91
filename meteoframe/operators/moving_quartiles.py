"""Quartiles of the values around each row of a time series, for any number of rows in reach.

A window frame that moves at both ends is worked out anew for each row, so its cost grows with the reports in
reach. Here the values of one stretch of a series are sorted bit by bit once, and each frame is then answered
in as many steps as the number of different values has bits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

#: Frames answered at a time, which bounds the memory they take.
_AT_ONCE = 1 << 16


def frame_quartiles(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower and upper quartile of each ``values[first:last]``, linearly interpolated. No frame may be empty."""
    distinct, codes = np.unique(values, return_inverse=True)
    # For each bit, from the highest: how many codes before a position lack it. Codes are then dealt anew, those without it first.
    levels = []
    for bit in range(max(len(distinct) - 1, 0).bit_length() - 1, -1, -1):
        lacks = (codes >> bit) & 1 == 0
        levels.append((bit, np.concatenate([[0], np.cumsum(lacks)])))
        codes = np.concatenate([codes[lacks], codes[~lacks]])

    def ranked(a: np.ndarray, b: np.ndarray, rank: np.ndarray) -> np.ndarray:
        code = np.zeros(len(rank), np.int64)
        for bit, lacking in levels:
            a0, b0 = lacking[a], lacking[b]
            has = rank >= b0 - a0
            code |= has.astype(np.int64) << bit
            rank = np.where(has, rank - (b0 - a0), rank)
            a, b = np.where(has, lacking[-1] + a - a0, a0), np.where(has, lacking[-1] + b - b0, b0)
        return distinct[code]

    out = np.empty((2, len(first)))
    for start in range(0, len(first), _AT_ONCE):
        part = slice(start, start + _AT_ONCE)
        a, b = first[part], last[part]
        for row, share in zip(out, (0.25, 0.75)):
            place = (b - a - 1) * share
            below, above = np.floor(place), np.ceil(place)
            low, high = ranked(a, b, below.astype(np.int64)), ranked(a, b, above.astype(np.int64))
            row[part] = np.where((below == above) | (low == high), low, (above - place) * low + (place - below) * high)
    return out[0], out[1]


def add_quartiles(seconds: str, values: Sequence[str], reach: int, own: str) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow``: keeps the rows marked ``own`` and adds ``_low_`` and ``_high_`` columns, the
    quartiles of each of ``values`` from ``reach`` seconds before a row to as many after it. They are NULL where
    the row's own value is."""
    def run(rows: pa.Table) -> pa.Table:
        at = rows[seconds].to_numpy()
        order = np.argsort(at, kind="stable")
        at = at[order]
        mine = rows[own].to_numpy()
        kept = rows.filter(rows[own])
        for c in values:
            known = rows[c].is_valid().to_numpy()[order]
            value = rows[c].to_numpy()[order][known].astype(float)
            asked = mine[order][known]
            times = at[known]
            first = np.searchsorted(times, times[asked] - reach)
            last = np.searchsorted(times, times[asked] + reach, "right")
            places = order[known][asked]
            for name, quartile in zip((f"_low_{c}", f"_high_{c}"), frame_quartiles(value, first, last)):
                column, missing = np.zeros(len(at)), np.ones(len(at), bool)
                column[places], missing[places] = quartile, False
                kept = kept.append_column(name, pa.array(column[mine], pa.float64(), mask=missing[mine]))
        return kept
    return run
