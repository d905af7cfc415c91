"""Join helpers that broadcast a side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a keyed lookup table may have to be broadcast (a few tens of MB per executor).
MAX_BROADCAST_ROWS = 1_000_000
# Wide rows that one task can sort in memory beside those of its neighbours.
TASK_ROWS = 250_000


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner",
                lookup_rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a row-level table to a keyed lookup table.

    The lookup is broadcast only when its measured row count is within ``max_rows``; otherwise a
    shuffle join is planned and adaptive execution splits skewed keys.
    """
    if lookup_rows is None:
        lookup_rows = lookup.count()
    if lookup_rows <= max_rows:
        lookup = F.broadcast(lookup)
    return big.join(lookup, on, how)


def deal_for_sort(df: DataFrame, rows: int, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deals ``rows`` rows by ``keys`` to about as many tasks as hold ``task_rows`` each, for windows over these keys.

    The session's number of shuffle partitions doesn't grow with the rows. Tasks that get more than fits into their
    memory spill it to disk. Few rows are left as they are: adaptive execution deals them to all cores.
    """
    tasks = -(-rows // task_rows)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df
