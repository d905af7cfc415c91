"""Document fingerprints that follow edit distance: order MinHash, in DataFrame functions only.

A text is a row of pieces, its k-mers are runs of successive pieces, and a number tells equal k-mers apart. Of these
numbered k-mers each of several hash orders selects the least few, which are then put back into the order they have in the
text and hashed together. So two texts agree in an entry of their fingerprints only if they share these k-mers in the
same order: moving text around counts as an edit, unlike with plain MinHash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces: at most six characters of a word, so that an insertion shifts pieces only up to the word's end. Characters of
#: scripts that don't space words stand alone.
PIECE = r"[\x{2E80}-\x{FFFF}]|[^\s\x{2E80}-\x{FFFF}]{1,6}"
#: Pieces in a k-mer, k-mers selected by each order, and orders: entries of a fingerprint.
KMER, SELECTED, ENTRIES = 3, 2, 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _numbered(kmers: Column) -> Column:
    """Hashes of (k-mer, how many equal ones come before it) with their places, by hash. ``kmers`` are sorted structs
    (h, at), so equal ones are neighbours. The first of them keeps its hash; only the others, often none, are numbered."""
    same = lambda s: lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"])
    fresh = lambda s: lambda x, i: ~same(s)(x, i)
    starts = lambda s: F.array_compact(F.transform(s, lambda x, i: F.when(fresh(s)(x, i), i)))
    counts = lambda s: _let(starts(s), lambda r: F.flatten(F.transform(
        r, lambda start, j: F.sequence(F.lit(1), F.coalesce(F.get(r, j + 1), F.size(s)) - start))))
    numbered = lambda s: _let(counts(s), lambda number: F.transform(
        s, lambda x, i: F.struct(F.xxhash64(x["h"], F.get(number, i)).alias("h"), x["at"].alias("at"))))
    return _let(kmers, lambda s: _let(F.filter(s, same(s)), lambda more: F.when(F.size(more) == 0, s).otherwise(
        F.sort_array(F.concat(F.filter(s, fresh(s)), numbered(more))))))


def fingerprint(text: Column) -> Column:
    """``ENTRIES`` integers for a text; none for a text without pieces. Equal texts give equal fingerprints.

    All orders come from one hash: order j starts at the j-th of equal parts of its range and goes round. A sorted list
    thus serves them all, and short texts need no filling up.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), 0)
    kmers = _let(pieces, lambda p: F.sort_array(F.transform(
        p, lambda x, i: F.struct(F.xxhash64(x, *[F.get(p, i + k) for k in range(1, KMER)]).alias("h"), i.alias("at")))))
    part = lambda x: F.shiftright(x["h"], 64 - (ENTRIES - 1).bit_length()).cast("int") + ENTRIES // 2

    def entries(s: Column) -> Column:
        # For each part of the range the first k-mer at or after its start.
        begins = F.array_compact(F.transform(s, lambda x, i: F.when(~part(F.get(s, i - 1)).eqNullSafe(part(x)), i)))
        reached = lambda i: F.when(i == 0, -1).otherwise(part(F.get(s, i - 1)))
        firsts = F.flatten(F.transform(begins, lambda i: F.array_repeat(i, part(F.get(s, i)) - reached(i))))
        around = F.concat(s, F.slice(s, 1, SELECTED - 1))
        in_text_order = lambda chosen: F.transform(F.sort_array(F.transform(chosen, lambda x: F.struct(x["at"], x["h"]))), lambda x: x["h"])
        upper_half = lambda chosen: F.shiftright(F.xxhash64(chosen), 32).cast("int")
        return _let(firsts, lambda f: _let(around, lambda a: F.transform(
            F.sequence(F.lit(0), F.lit(ENTRIES - 1)),
            lambda j: upper_half(in_text_order(F.slice(a, F.coalesce(F.get(f, j), F.lit(0)) + 1, SELECTED))))))

    return _let(_numbered(kmers), lambda s: F.when(F.size(s) > 0, entries(s)).otherwise(F.array().cast("array<int>")))


def likeness(a: Column, b: Column) -> Column:
    """Share of entries in which two fingerprints agree (0 to 1); two without entries are alike."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.greatest(F.size(a), F.size(b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(same)


def as_text(entries: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each entry."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(texts: DataFrame, columns: dict[str, Column], parts: int | None = None) -> DataFrame:
    """Adds ``columns`` to rows of (doc_id, text), and ``next``: a struct of the text and these columns of the next row by
    falling ``doc_id``. The first row follows the last.

    Rows without an id come last; rows that repeat one are ordered by a hash of their text. Rows are cut into ranges of
    ids, each sorted by itself and extended by the first row of the range after it. An id with many rows takes several
    ranges, as many as the quantiles that fall on it.
    """
    parts = parts or int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The complement of an id falls as the id rises.
    keyed = texts.withColumns({"_down": F.bitwise_not(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))),
                               "_hash": F.xxhash64("text")})
    cuts = keyed.agg(F.percentile_approx("_down", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    cuts = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    lower, equal = (F.size(F.filter(cuts, f)) for f in (lambda c: c < F.col("_down"), lambda c: c == F.col("_down")))
    share = F.shiftright("_hash", 33) / (1 << 31) + 0.5
    keyed = keyed.withColumn("_part", (lower + F.floor(share * (equal + 1))).cast("int"))
    # One row for each range: the key of its first row, and the range before it, which needs that row too.
    firsts = keyed.groupBy("_part").agg(F.min(F.struct("_down", "_hash")).alias("key")).select("_part", "key.*")
    before = F.coalesce(F.lag("_part").over(Window.orderBy("_part")), F.max("_part").over(Window.partitionBy()))
    extra = (keyed.join(F.broadcast(firsts.withColumn("_before", before)), ["_part", "_down", "_hash"]).dropDuplicates(["_part"])
             .drop("_part").withColumnRenamed("_before", "_part").withColumn("_extra", F.lit(True)))
    rows = keyed.withColumn("_extra", F.lit(False)).unionByName(extra).withColumns(columns)
    order = Window.partitionBy("_part").orderBy("_extra", "_down", "_hash")
    return (rows.withColumn("next", F.lead(F.struct("text", *columns)).over(order)).filter(~F.col("_extra"))
            .drop("_down", "_hash", "_part", "_extra"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text), and how they respond to edits.

    The edited text has its last half (rounded down) replaced by as many characters from the start of the next document
    by falling id. Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the likeness of the
    text's fingerprint to the edited text's (``near_edited``) and to the next document's (``near_next``). NULL texts are
    empty. Repeated rows are fingerprinted one by one; a single row is its own next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, {"entries": fingerprint(F.col("text"))})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "entries",
                       F.col("next.entries").alias("next_entries"))
    rows = rows.withColumn("edited_entries", fingerprint(F.col("edited")))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("entries")).alias("fingerprint"),
                       as_text(F.col("edited_entries")).alias("edited_fingerprint"),
                       likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
                       likeness(F.col("entries"), F.col("next_entries")).alias("near_next"))
