"""Data-quality operators: key counts, audits of codes and NULLs, incomplete-row filters."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.decode import to_number


def key_counts(df: DataFrame, key: str, out: str = "n_rows") -> DataFrame:
    """Rows per key; NULL keys form no row. A partial aggregate, so a hot key is cheap."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def code_counts(df: DataFrame, codes: dict[str, float], abs_codes: dict[str, float] | None = None,
                numeric: Sequence[str] = ()) -> DataFrame:
    """One row: per column, the rows whose value equals its missing-value code.

    Columns in ``numeric`` are text and are read as numbers first."""
    def val(c):
        return to_number(c) if c in numeric else F.col(c)
    aggs = [F.count_if(val(c) == F.lit(code)).alias(c) for c, code in codes.items()]
    aggs += [F.count_if(F.abs(val(c)) == F.lit(code)).alias(c) for c, code in (abs_codes or {}).items()]
    return df.agg(*aggs)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of NULLs in each column."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def worked_out(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The same rows, with ``cols`` worked out once, before any later filter over them.

    Spark moves a filter below the expressions that it refers to and evaluates them there as well, some several
    times. It moves none below a generator, here one that gives each row back."""
    rest = [F.col(c) for c in df.columns if c not in set(cols)]
    return df.select(*rest, F.inline(F.array(F.struct(*cols)))).select(*df.columns)


def all_present(cols: Sequence[str]):
    """Predicate: none of the columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def all_present_and_numbers(df: DataFrame, cols: Sequence[str]):
    """Predicate: no NULL in any column and no NaN in a floating-point column."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return cond
