"""Keyed time series: ordering, lags across a hot key, gaps, rates and interpolation.

A station's reports form a series ordered by time. One station can hold a large share of all
rows, so nothing here partitions by the key alone over row-level data. Instead each key is cut
into time *blocks* of bounded size (``series_blocks``), windows run per (key, block), and the few
rows at block edges are fixed up with a second, tiny window over at most ``2*k`` rows per block.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sizing import join_lookup

BLOCK = "_block"
POS = "_pos"

# Rows per block; a block is the unit one task sorts for a window.
DEFAULT_BLOCK_ROWS = 250_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def series_blocks(df: DataFrame, key: str, time: Column, rows_per_block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per key: its rows (``n_rows``) and, for a key with more rows than one block holds, what
    ``block_of`` needs to cut its series by row counts.

    Rows are counted per key and month (a partial aggregate, so a hot key costs a few rows per map
    task). A stray early or late report then takes a month of its own and leaves the rest alone.
    """
    sec = F.unix_timestamp(time)
    months = df.groupBy(key, _month(time).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.min(sec).alias("first"), F.max(sec).alias("last"))
    earlier = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    entry = F.when(F.col("month").isNotNull(), F.struct("month", "before", "n", "first", "last"))
    keys = months.groupBy(key).agg(F.sum("n").alias("n_rows"), F.min("month").alias("_month0"),
                                   F.max("month").alias("_month1"), F.collect_list(entry).alias("_found"))
    # One entry for each month of the range, so that a row finds its own by position.
    by_month = F.transform(F.sequence("_month0", "_month1"),
                           lambda m: F.get(F.filter("_found", lambda e: e["month"] == m), F.lit(0)))
    return keys.select(key, "n_rows", "_month0",
                       F.when(F.col("n_rows") > rows_per_block, by_month).alias("_months"))


def block_of(time: Column, rows_per_block: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block id of a row, given the columns of ``series_blocks``: its estimated position in the
    series, divided by the rows of a block. Rows are taken as evenly spread within a month. The id
    depends on the time alone and never falls as time goes on."""
    month = F.get("_months", _month(time) - F.col("_month0"))
    share = (F.unix_timestamp(time) - month["first"]) / (month["last"] - month["first"] + 1)
    return F.coalesce(F.floor((month["before"] + month["n"] * share) / rows_per_block), F.lit(0)).cast("long")


def lag_across_blocks(df: DataFrame, key: str, order: Sequence, lags: dict[str, tuple],
                      block: str = BLOCK, pos: str = POS,
                      cache: Callable[[DataFrame], DataFrame] | None = None,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Adds lag columns over each key's series and the row's position ``pos`` (from 1) in its block.

    ``lags`` maps output name -> (column, offset). ``order`` orders rows inside a block and, with
    the block id, defines the series order (blocks must follow time). Rows of one block are
    sorted by one task; for the first ``k`` rows of a block, the lagged values come from the last
    rows of earlier blocks through a small window over block edges.

    The windowed rows feed both the block interiors and the edge fix-up; pass ``cache`` (a function
    that writes the frame and reads it back) so they are shuffled and sorted once.
    ``keep`` narrows the output to those columns (plus key, block, position and the lags) before
    anything is cached; the ordering columns are only needed inside the window.
    """
    k = max(off for _, off in lags.values())
    order_cols = [_col(c) for c in order]
    w = Window.partitionBy(key, block).orderBy(*order_cols)
    d = df.withColumn(pos, F.row_number().over(w))
    d = d.withColumn("_edge_tail", F.lead(F.lit(1), k).over(w).isNull())
    d = d.withColumns({name: F.lag(_col(c), off).over(w) for name, (c, off) in lags.items()})
    if keep is not None:
        sources = [c for c, _ in lags.values() if isinstance(c, str)]
        cols = list(dict.fromkeys([key, block, pos, "_edge_tail", *keep, *sources, *lags.keys()]))
        d = d.select(*cols)
    if cache is not None:
        d = cache(d)

    inner = d.where(F.col(pos) > k)
    edge = d.where((F.col(pos) <= k) | F.col("_edge_tail"))
    we = Window.partitionBy(key).orderBy(F.col(block), F.col(pos))
    heads = (edge.withColumns({name: F.lag(_col(c), off).over(we) for name, (c, off) in lags.items()})
             .where(F.col(pos) <= k))
    return inner.unionByName(heads).drop("_edge_tail")


def with_gap_minutes(df: DataFrame, key: str, seconds: Column, order: Sequence,
                     out: str = "dt_min", block: str = BLOCK, pos: str = POS,
                     cache: Callable[[DataFrame], DataFrame] | None = None,
                     keep: Sequence[str] | None = None) -> DataFrame:
    """Minutes since the previous row of the series; NULL for a series' first row."""
    d = df.withColumn("_sec", seconds)
    d = lag_across_blocks(d, key, order, {"_sec_prev": ("_sec", 1)}, block, pos, cache, keep)
    return d.withColumn(out, (F.col("_sec") - F.col("_sec_prev")) / F.lit(60.0)).drop("_sec", "_sec_prev")


def interpolate_linear(df: DataFrame, key: str, ts: str, order: Sequence[str], cols: Sequence[str],
                       block: str = BLOCK,
                       cache: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Fills a NULL with linear interpolation in time between the nearest earlier and later
    non-NULL values of the same key; leading and trailing NULLs stay NULL.

    ``order`` names the columns that order a key's rows (ascending, NULLs first). Both neighbours
    come from running windows (the later one over the reversed order), which Spark evaluates in
    one pass per block. Neighbours in other blocks are carried across with the same kind of
    window over a table of one row per block, so no task sorts more than a block. The windowed rows
    are read twice; ``cache`` works as in ``lag_across_blocks``.
    """
    fwd_order = [F.col(c).asc_nulls_first() for c in order]
    rev_order = [F.col(c).desc_nulls_last() for c in order]
    running = (Window.unboundedPreceding, Window.currentRow)
    w_back = Window.partitionBy(key, block).orderBy(*fwd_order).rowsBetween(*running)
    w_rev = Window.partitionBy(key, block).orderBy(*rev_order).rowsBetween(*running)
    w_pos = Window.partitionBy(key, block).orderBy(*fwd_order)
    sec = F.unix_timestamp(F.col(ts))
    d = df.withColumn("_isec", sec)
    d = d.withColumns({f"_k_{c}": F.when(F.col(c).isNotNull(),
                                          F.struct(F.col("_isec").alias("t"), F.col(c).alias("v")))
                       for c in cols})
    d = d.withColumns({f"_p_{c}": F.last(f"_k_{c}", ignorenulls=True).over(w_back) for c in cols})
    d = d.withColumn("_ipos", F.row_number().over(w_pos))
    d = d.withColumn("_ilast", F.lead(F.lit(1), 1).over(w_pos).isNull())
    d = d.withColumns({f"_n_{c}": F.last(f"_k_{c}", ignorenulls=True).over(w_rev) for c in cols})

    if cache is not None:
        d = cache(d.drop(*[f"_k_{c}" for c in cols]))

    # One row per (key, block): its last and first known value of each column.
    per_block = (d.where((F.col("_ipos") == 1) | F.col("_ilast"))
                 .groupBy(key, block)
                 .agg(*[F.max(F.when(F.col("_ilast"), F.col(f"_p_{c}"))).alias(f"_bl_{c}") for c in cols],
                      *[F.max(F.when(F.col("_ipos") == 1, F.col(f"_n_{c}"))).alias(f"_bf_{c}") for c in cols]))
    wb_back = Window.partitionBy(key).orderBy(F.col(block).asc()).rowsBetween(Window.unboundedPreceding, -1)
    wb_rev = Window.partitionBy(key).orderBy(F.col(block).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        key, block,
        *[F.last(f"_bl_{c}", ignorenulls=True).over(wb_back).alias(f"_cp_{c}") for c in cols],
        *[F.col(f"_bf_{c}") for c in cols],
    ).select(
        key, block, *[F.col(f"_cp_{c}") for c in cols],
        *[F.last(f"_bf_{c}", ignorenulls=True).over(wb_rev).alias(f"_cn_{c}") for c in cols],
    )
    d = join_lookup(d, carry, [key, block], "left")  # a row per block: the wide rows stay where they are
    out = {}
    for c in cols:
        prev = F.coalesce(F.col(f"_p_{c}"), F.col(f"_cp_{c}"))
        nxt = F.coalesce(F.col(f"_n_{c}"), F.col(f"_cn_{c}"))
        span = nxt["t"] - prev["t"]
        frac = F.try_divide((F.col("_isec") - prev["t"]).cast("double"), span.cast("double"))
        filled = F.when(span == 0, prev["v"]).otherwise(prev["v"] + (nxt["v"] - prev["v"]) * frac)
        out[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(prev.isNotNull() & nxt.isNotNull(), filled)
    d = d.withColumns(out)
    drop = ["_isec", "_ipos", "_ilast"] + [f"_{p}_{c}" for c in cols for p in ("k", "p", "n", "cp", "cn")]
    return d.drop(*drop)
