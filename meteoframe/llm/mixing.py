"""Mixing sources to target weights, with DataFrame functions alone.

Each document gets a fixed random place between 0 and 1 from a hash of its id. A source's share of
the mix is every document whose place lies below a threshold, so a larger budget only adds documents.
Thresholds are found from sums of sizes per hash bucket, without sorting documents: the bucket in
which the budget runs out is split again until it holds next to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import join_lookup
from .frames import written

#: Weights given to the sources in order, from the first again after the last.
WEIGHTS = (5, 2, 1)
#: Largest number of times that a document may be taken.
MOST_COPIES = 3

_DIGIT_BITS, _DIGITS = 10, 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` words for each source (one row each) from ``source`` and ``size``.

    Sources in code-point order, NULL last, share the total by weight. None gets more than
    ``MOST_COPIES`` times its own size; what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(order) - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_COPIES))
    # Sources reach their limits in order of limit by weight; ``level`` is what a unit of weight
    # gets once all earlier sources are at theirs.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumns({"level": level, "place": F.row_number().over(filling)})
            .withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
            .withColumn("shared", F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"])
            .select("source", "source_size", F.when(F.col("full"), F.col("limit").cast("double"))
                    .otherwise(F.col("weight") * F.col("shared")).alias("target")))


def _point() -> Column:
    """The place of a document among all, from its id."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _DIGIT_BITS * _DIGITS)


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``copies`` to rows with ``doc_id`` and ``source``."""
    copies = F.col("whole") + F.when(_point() < F.col("below"), 1).otherwise(0)
    return join_lookup(rows, plan, F.col("source").eqNullSafe(F.col("plan_of"))).withColumn("copies", copies.cast("int"))


def _sizes(docs: DataFrame) -> DataFrame:
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return written(docs.select("doc_id", "source", _point().alias("point"), F.coalesce(words, F.lit(0)).cast("long").alias("size")),
                   "mix-sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text, source) the mix takes.

    ``size`` counts the words of the whole text (NULL: 0), ``copies`` says how often the document is
    taken and ``taken`` is their product. Copies depend on the id and the sums alone, so reruns
    agree; rows that repeat an id are taken alike. An empty table gives an empty mix.
    """
    sizes = _sizes(docs)
    return (_with_copies(sizes, _plan(sizes))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns."""
    taken = _with_copies(docs, _plan(_sizes(docs))).filter("copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def _plan(sizes: DataFrame) -> DataFrame:
    """A row for each source: how often all of it is taken, and below which place once more."""
    targets = source_targets(sizes).withColumn(
        "whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    targets = written(targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    n_sources = targets.count()

    # ``cut``: the bucket of each source in which its budget runs out, and what is left on entering it.
    cut = targets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("bucket"), F.col("rest").alias("left"),
                         F.lit(0).cast("long").alias("words"))
    for digit in range(_DIGITS):
        shift = _DIGIT_BITS * (_DIGITS - 1 - digit)
        inner = join_lookup(sizes, cut, F.col("source").eqNullSafe(F.col("of"))
                            & (F.shiftright("point", shift + _DIGIT_BITS) == F.col("bucket")), lookup_rows=n_sources)
        sums = (inner.groupBy("of", "left", F.shiftright("point", shift).alias("bucket"))
                .agg(F.sum("size").alias("words"))
                .withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))))
        cut = (sums.filter(F.col("upto") > F.col("left")).groupBy("of")
               .agg(F.min(F.struct("bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words"))
                    .alias("at")).select("of", "at.*"))
    # The last bucket goes in if that comes nearer to the budget than leaving it out.
    cut = cut.select(F.col("of").alias("cut_of"),
                     (F.col("bucket") + F.when(2 * F.col("left") >= F.col("words"), 1).otherwise(0)).alias("below"))
    return written(targets.join(cut, F.col("source").eqNullSafe(F.col("cut_of")), "left").select(
        F.col("source").alias("plan_of"), "source_size", "target", "whole", F.coalesce("below", F.lit(0)).alias("below")), "mix-plan")
