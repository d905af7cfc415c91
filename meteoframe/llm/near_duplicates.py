"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its smallest hashes. Inverted lists
of the retained values bring similar documents together, the union of two sketches estimates their
similarity, and full shingle sets confirm what is likely. Documents with equal sets are merged before,
so copies cost nothing.

Two similar documents nearly always share one of their first values. Values found in many documents
would make long lists, so documents are listed under their first rare ones. Only documents with few of
these, as in a large group of near copies, are listed under common values too; there each document meets
a few leaders of the list, and those that stay apart from the list's main component then meet all others
that they could match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import join_lookup
from .components import connected_components
from .frames import map_batches, written
from .words import Words, mix, ngram_hashes

#: Retained hashes of a document, and how many of them it is listed under.
SKETCH, LISTED = 32, 10
#: Documents in a list from which on its value counts as common.
COMMON = 32
#: Differences may all lie in rare values. Only where these are so many times what similar documents may differ
#: in do such documents surely meet under them; others are listed under common values as well.
_RARE_TIMES = 3
_LEADERS, _COMMON_LISTED = 8, 5
#: Documents under common values have longer sketches, since most of their neighbours nearly match.
_WIDE = 256
#: How far an estimate from so many values may lie below the threshold (4.5 standard deviations).
_DOUBT = {SKETCH: 0.3, _WIDE: 0.1}


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of a text's shingles in ascending order; a shorter text is one shingle as a whole."""
    if 0 < len(hashes) < size:
        return mix(ngram_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    found = np.sort(ngram_hashes(hashes, size))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _signed(hashes: np.ndarray) -> np.ndarray:
    """As signed integers in the same order."""
    return (hashes ^ np.uint64(1 << 63)).view(np.int64)


def sketches(docs: DataFrame, size: int, most: int = SKETCH) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the whole set, and its smallest hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(1), lower=True)
            sets = [shingles(words.of(k), size) for k in range(len(batch))]
            # Two sums over differently mixed hashes tell sets apart.
            prints = [b"%016x%016x" % (int(mix(s).sum()), int(mix(s ^ np.uint64(0x5DEECE66D)).sum())) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([p.decode() for p in prints]),
                 pa.array([_signed(s[:most]) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {kind}, n_shingles bigint, print string, sketch array<bigint>")


def _estimate(a: Column, b: Column, most: int) -> Column:
    """Share of the smallest values of two sketches' union that both have: estimates the similarity."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, most)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two rows with long sketches may be similar. Where these hold the whole sets, that is exact."""
    left, right = F.col(f"{a}.wide"), F.col(f"{b}.wide")
    shared = F.size(F.array_intersect(left, right))
    whole = F.greatest(f"{a}.n", f"{b}.n") <= _WIDE
    return (F.when(whole, 100 * shared >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - shared))
            .otherwise(_estimate(left, right, _WIDE) >= percent / 100 - _DOUBT[_WIDE]))


def _fits(percent: int) -> Column:
    """Sets whose sizes differ too much can't be similar."""
    return F.least("a.n", "b.n") * 100 >= percent * F.greatest("a.n", "b.n")


def private_shingles(texts: DataFrame, size: int) -> DataFrame:
    """For each document (doc_id, text) the number of shingles that no other of them has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(1), lower=True)
            sets = [shingles(words.of(k), size) for k in range(len(batch))]
            ids = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    return (map_batches(texts, run, "id bigint, shingle bigint")
            .groupBy("shingle").agg(F.count("*").alias("documents"), F.min("id").alias("id")).filter("documents = 1")
            .groupBy("id").agg(F.count("*").alias("private")))


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of documents whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = Words(batch.column(2), lower=True), Words(batch.column(3), lower=True)
            keep = []
            for k in range(len(batch)):
                a, b = shingles(left.of(k), size), shingles(right.of(k), size)
                shared = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.select("a", "b").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return map_batches(both.select("a", "b", "text_a", "text_b"), run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Documents are linked if at least ``percent`` per cent of all their distinct shingles are common to
    both. ``component_id`` is the smallest id reachable over links and ``kept`` marks the document that
    has it. NULL texts and texts without words have no shingles and no links. Rows that repeat an id
    belong together; rows without one are kept and linked with nothing.
    """
    rows = written(sketches(docs, shingle_words), "sketches")
    sets = written(rows.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                   .groupBy("print").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                         F.first("sketch").alias("sketch")), "shingle-sets")
    values = sets.select("id", F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().filter(F.col("count") > COMMON).select("value", F.lit(True).alias("common"))
    split = (values.join(common, "value", "left")
             .groupBy("id").agg(F.array_sort(F.collect_list(F.when(F.col("common").isNull(), F.col("value")))).alias("rare"),
                                F.array_sort(F.collect_list(F.when(F.col("common"), F.col("value")))).alias("common")))
    lists = written(sets.drop("print").join(split, "id"), "value-lists")

    rare = lists.select("id", "n", "sketch", F.slice("rare", 1, LISTED).alias("keys")).withColumn("value", F.explode("keys"))
    first_shared = F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.value")
    # Rare values bring documents together, but only whole sketches are fair samples to estimate from.
    alike = _estimate(F.col("a.sketch"), F.col("b.sketch"), SKETCH)
    near = written(rare.alias("a").join(rare.alias("b"), (F.col("a.value") == F.col("b.value")) & (F.col("a.id") < F.col("b.id"))
                                 & _fits(percent) & first_shared & (alike >= percent / 100 - _DOUBT[SKETCH]))
                   .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), alike.alias("alike")), "near-pairs")

    crowd = lists.filter(100 * F.size("rare") < _RARE_TIMES * (100 - percent) * F.size("sketch"))
    involved = crowd.select("id").unionByName(near.select(F.explode(F.array("a", "b")).alias("id"))).distinct()
    texts = written(join_lookup(docs.select("doc_id", "text"), involved.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi"),
                    "candidate-texts")

    # Shingles of its own limit what a document can share with any other: those with fewest lead a list.
    crowd_texts = texts.join(crowd.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    wide = sketches(crowd_texts, shingle_words, _WIDE).groupBy(F.col("doc_id").alias("id")).agg(F.first("sketch").alias("wide"))
    crowded = written(crowd.join(private_shingles(crowd_texts, shingle_words), "id", "left").join(wide, "id")
                      .select("id", "n", (F.col("n") - F.coalesce("private", F.lit(0))).alias("open"), "sketch", "wide",
                              F.slice("common", 1, _COMMON_LISTED).alias("listed")).withColumn("value", F.explode("listed")), "crowded-lists")
    leader = lambda k: F.min(F.when(F.pmod(F.xxhash64("id"), F.lit(_LEADERS)) == k, F.struct(
        (F.col("n") - F.col("open")).alias("private"), "id", "n", "open", "sketch", "wide")))
    leaders = (crowded.groupBy("value").agg(F.array_compact(F.array(*map(leader, range(_LEADERS)))).alias("leaders"))
               .select("value", F.inline("leaders")))
    shared = F.least("a.open", "b.open")
    can_match = 100 * shared >= percent * (F.col("a.n") + F.col("b.n") - shared)

    def met(some: DataFrame, few: DataFrame, condition: Column) -> DataFrame:
        """Likely pairs of documents in the same list. A list may be long, so its rows are spread by id."""
        spread = some.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
        # All conditions stand in the join, the cheap ones first; a filter after it would be tested before them.
        pairs = join_lookup(spread.alias("a"), few.alias("b"), (F.col("a.value") == F.col("b.value")) & _fits(percent) & can_match
                            & condition & (alike >= percent / 100 - _DOUBT[SKETCH]) & _alike("a", "b", percent))
        return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), alike.alias("alike")).distinct()

    likely = written(near.unionByName(met(crowded, leaders, F.col("a.id") != F.col("b.id"))), "likely-pairs")

    def linked(links: DataFrame | None, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Confirms pairs, and returns all links so far with the component of each linked document."""
        new = confirm(pairs, texts, shingle_words, percent)
        links = written(links.unionByName(new) if links else new, "links")
        return links, connected_components(links)

    # Each document's likeliest partner links most groups. After that, only pairs that are still apart count.
    best = (likely.unionByName(likely.select(F.col("b").alias("a"), F.col("a").alias("b"), "alike"))
            .groupBy("a").agg(F.max(F.struct("alike", -F.col("b")))["col2"].alias("b")).select("a", (-F.col("b")).alias("b")))
    links, parts = linked(None, best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    apart = (likely.join(parts.withColumnsRenamed({"node": "a", "component": "part_a"}), "a", "left")
             .join(parts.withColumnsRenamed({"node": "b", "component": "part_b"}), "b", "left")
             .filter(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b").distinct())
    links, parts = linked(links, apart)
    placed = written(crowded.join(parts.withColumnRenamed("node", "id"), "id", "left")
                     .withColumn("part", F.coalesce("component", "id")).drop("component"), "crowded-parts")
    main = (placed.groupBy("value", "part").count().groupBy("value")
            .agg(F.max(F.struct("count", "part"))["part"].alias("main")))
    # A stray is worth a look only if it could match the document of its list with the fewest own shingles.
    fewest = placed.groupBy("value").agg(F.min(F.col("n") - F.col("open")).alias("fewest"))
    strays = (placed.join(main, "value").filter("part != main").join(fewest, "value")
              .filter(100 * F.col("open") >= percent * (F.col("n") + F.col("fewest"))).distinct())
    first_list = F.array_min(F.array_intersect("a.listed", "b.listed")) == F.col("a.value")
    links, parts = linked(links, met(placed, strays, (F.col("a.part") != F.col("b.part")) & first_list).select("a", "b"))
    # Rows that repeat an id with other texts tie the groups of these texts together.
    repeated = rows.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("print").alias("print"), F.max("print").alias("last")).filter("print != last").select("doc_id")
    ties = written(join_lookup(rows.select("doc_id", "print"), repeated, "doc_id").join(sets.select("print", "id"), "print")
                   .select(F.col("doc_id").alias("a"), F.col("id").alias("b")).filter("a != b"), "repeated-ids")
    if not ties.isEmpty():
        parts = connected_components(links.unionByName(ties))
    parts = parts.withColumnRenamed("node", "id")

    groups = written(sets.select("print", "id").join(parts, "id", "left")
                     .select("print", F.coalesce("component", "id").alias("component")), "groups")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id"))
    return (join_lookup(rows.drop("sketch"), groups, "print", "left", max_rows=100_000)
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
