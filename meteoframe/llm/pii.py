"""Personal data: fixed patterns, and identifiers discovered from the words around them.

E-mail and IP addresses, card and phone numbers have a form that a pattern finds. Other identifiers
(a member number, a phone number without its country code) show only by context. The fixed patterns'
finds seed a bootstrap: the words before them become lexical patterns, patterns that nearly always
precede an identifier gain confidence, what they precede becomes an instance that supports further
patterns, and confident patterns report identifiers that no fixed pattern knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import join_lookup
from .frames import declared, map_batches, with_text, written
from .words import Words, ngram_hashes

#: Kinds of personal data, in the order in which spans at the same place are listed. The last one
#: holds what only context gives away.
KINDS = ["email", "ip", "card", "phone", "identifier"]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive digits: after a run of digits that fails, no later start within the run can match.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in code points, by start and then kind."""
    found = []
    upto, at = 0, text.find("@")
    while at >= 0:
        # The part before the @ reaches back over allowed characters, not into the match before.
        before = text[upto:at]
        start = upto + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
            upto = domain.end()
        else:
            upto = at
        at = text.find("@", max(upto, at + 1))
    for m in _IP.finditer(text):
        if all(map(_small, m.groups())):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_NUMERIC = np.isin(np.arange(256), np.frombuffer(b"0123456789+-().", np.uint8))
#: Characters around an identifier that don't belong to it.
_EDGE = b".,;:!?\"'[]{}<>"
#: Least digits of an identifier that has no @, and of one that may support further patterns: shorter numbers
#: turn up in many places by chance.
_LEAST_DIGITS, _TELLING_DIGITS = 4, 6


def _candidates(words: Words) -> Iterator[tuple[int, int, int, int, bool]]:
    """(text, first word, start and end byte, whether it's telling) of each word or run of numeric words like an identifier."""
    if not len(words.starts):
        return
    def per_word(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[words.data], dtype=np.int32)])
        return sums[words.ends] - sums[words.starts]
    digits, at_signs = per_word(_DIGIT), per_word(np.arange(256) == ord("@"))
    numeric = (per_word(_NUMERIC) == words.ends - words.starts) & (digits > 0)
    chosen = np.flatnonzero((digits > 0) | (at_signs > 0))
    texts = np.searchsorted(words.first, chosen, "right") - 1
    k = 0
    while k < len(chosen):
        first, total, text = chosen[k], digits[chosen[k]], texts[k]
        while (k + 1 < len(chosen) and numeric[chosen[k]] and numeric[chosen[k + 1]] and chosen[k + 1] == chosen[k] + 1
               and texts[k + 1] == text):
            k += 1
            total += digits[chosen[k]]
        if total >= _LEAST_DIGITS or at_signs[first]:
            start, end = int(words.starts[first]), int(words.ends[chosen[k]])
            raw = words.data[start:end].tobytes()
            start += len(raw) - len(raw.lstrip(_EDGE))
            end -= len(raw) - len(raw.rstrip(_EDGE))
            if start < end:
                yield int(text), int(first), start, end, bool(total >= _TELLING_DIGITS or at_signs[first])
        k += 1


#: A candidate's place (code points), a hash of its text, whether a fixed pattern found it, and the
#: hashes of the word before it and of the two words before it.
_CANDIDATE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("seed", pa.bool_()), ("telling", pa.bool_()),
                        ("patterns", pa.list_(pa.int64()))])
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _extract(batches: Iterator[pa.RecordBatch], keep: int, text_at: int) -> Iterator[pa.RecordBatch]:
    """Adds to the first ``keep`` columns what the fixed patterns find in the text, and its candidates."""
    for batch in batches:
        kept, column = batch.columns[:keep], batch.column(text_at)
        texts = [t or "" for t in column.to_pylist()]
        words = Words(column, lower=True)
        spans = [fixed_spans(t) for t in texts]
        found: list[list[dict]] = [[] for _ in texts]
        for text, first, low, high, telling in _candidates(words):
            data = words.data[words.bounds[text]:low].tobytes()
            start = len(data.decode())
            value = words.data[low:high].tobytes()
            end = start + len(value.decode(errors="replace"))
            before = words.hashes[max(words.first[text], first - 2):first]
            patterns = [int(before[-n:].view(np.int64)[0]) if n == 1 else int(ngram_hashes(before, 2).view(np.int64)[0])
                        for n in (1, 2) if len(before) >= n]
            found[text].append({"start": start, "end": end, "value": hash_of(value), "patterns": patterns, "telling": telling,
                                "seed": any(a < end and start < b for a, _, b in spans[text])})
        yield pa.RecordBatch.from_arrays(
            [*kept,
             pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in spans],
                      pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")]))),
             pa.array(found, pa.list_(_CANDIDATE))], [*batch.schema.names[:keep], "fixed", "candidates"])


def hash_of(value: bytes) -> int:
    return int(Words(pa.array([value.replace(b" ", b"").decode(errors="replace")])).hashes[:1].view(np.int64).sum())


#: Patterns are first looked up in a table of this many bits, so what tasks receive stays bounded.
_BITS = 1 << 20


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern's words occur in all texts, with or without an identifier after them."""
    marked = np.zeros(_BITS, bool)
    places = patterns.select(F.pmod("pattern", F.lit(_BITS)).cast("int").alias("place")).distinct().collect()
    marked[[r["place"] for r in places]] = True
    packed = np.packbits(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for batch in batches:
            words = Words(batch.column(0), lower=True)
            pairs = ngram_hashes(words.hashes, 2)
            inside = np.ones(len(pairs), bool)
            inside[words.first[(words.first > 0) & (words.first <= len(pairs))] - 1] = False
            hashes = np.concatenate([words.hashes, pairs[inside]])
            values, counts = np.unique(hashes[wanted[hashes & np.uint64(_BITS - 1)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                                             ["pattern", "times"])

    if not places:
        return patterns.select("pattern", F.lit(0).cast("long").alias("times"))
    return (map_batches(docs.select("text"), run, "pattern bigint, times bigint")
            .groupBy("pattern").agg(F.sum("times").alias("times")))


def find_personal_data(docs: DataFrame, least_confidence: float = 0.5, least_values: int = 4,
                       keep: list[str] | None = None) -> DataFrame:
    """Adds ``fixed`` and ``spans`` (arrays of start, kind, end) to the columns to keep (doc_id), for each row of ``docs``.

    ``fixed`` has what the fixed patterns find, ``spans`` also what context adds; ``kind`` indexes
    ``KINDS``. A pattern is one or two words in front of an identifier. Its confidence is the share of
    its occurrences in all texts that precede a believed instance, and it counts only with
    ``least_values`` different ones. An instance is believed as far as its best pattern; seeds fully. Patterns and
    instances support each other until no further pattern is trusted. What context may reveal is a word, or a run
    of numbers, with an @ or at least four digits.
    NULL texts are empty and have no spans. Repeated rows are reported one by one.
    """
    keep = keep or ["doc_id"]
    chosen, text_at = with_text(docs, keep)
    candidate = "struct<start:int,end:int,value:bigint,seed:boolean,telling:boolean,patterns:array<bigint>>"
    rows = written(map_batches(chosen, lambda batches: _extract(batches, len(keep), text_at),
                               f"{declared(docs, keep)}fixed {_SPANS}, candidates array<{candidate}>")
                   .withColumn("row", F.monotonically_increasing_id()), "personal-data")

    # The graph: one edge for each pattern and value, with the number of places where they meet.
    graph = written(rows.select(F.explode("candidates").alias("c")).filter("c.telling")
                    .select(F.explode("c.patterns").alias("pattern"), "c.value", "c.seed")
                    .groupBy("pattern", "value").agg(F.count("*").alias("met"), F.max("seed").alias("seed")), "pattern-graph")
    # Also patterns that no seed follows: what others reveal may support them in a later round.
    wide = written(graph.groupBy("pattern").agg(F.count("*").alias("values")).filter(F.col("values") >= least_values), "wide-patterns")
    known = written(_occurrences(docs, wide).join(wide, "pattern"), "pattern-occurrences")
    edges = graph.join(known.select("pattern", "times"), "pattern")
    # Belief only ever grows, so the search settles.
    belief, before, now = None, None, ()
    while now != before:
        scored = edges.withColumn("belief", F.col("seed").cast("double"))
        if belief is not None:
            scored = edges.join(belief, "value", "left").withColumn(
                "belief", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))))
        trusted = written(scored.groupBy("pattern", "times").agg(
            F.sum(F.col("met") * F.col("belief")).alias("hits"), F.sum((F.col("belief") > 0).cast("int")).alias("values"))
            .select("pattern", (F.col("hits") / F.greatest("times", "hits", F.lit(1))).alias("confidence"), "values")
            .filter((F.col("confidence") >= least_confidence) & (F.col("values") >= least_values)), "trusted-patterns")
        before, now = now, tuple(trusted.agg(F.count("*"), F.round(F.sum("confidence"), 6)).first())
        belief = (edges.filter(~F.col("seed")).join(trusted.select("pattern", "confidence"), "pattern")
                  .groupBy("value").agg(F.max("confidence").alias("found")))
    unseen = (rows.select("row", F.explode("candidates").alias("c")).filter(~F.col("c.seed"))
              .select("row", "c.start", "c.end", F.explode("c.patterns").alias("pattern"))
              .join(trusted, "pattern", "left_semi")
              .groupBy("row").agg(F.collect_set(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("added")))
    return (join_lookup(rows, written(unseen, "context-finds"), "row", "left", max_rows=200_000)
            .select(*keep, "fixed", F.array_sort(F.concat("fixed", F.coalesce("added", F.array().cast(_SPANS)))).alias("spans")))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, sorted by start, replaced by its kind in angle brackets."""
    name = lambda s: F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit(">"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("upto"))

    def step(done: Column, s: Column) -> Column:
        # A span that begins within another is covered by the other's name.
        gap = F.when(s["start"] >= done["upto"], F.concat(text.substr(done["upto"] + 1, s["start"] - done["upto"]), name(s)))
        return F.struct(F.concat(done["out"], F.coalesce(gap, F.lit(""))).alias("out"),
                        F.greatest(done["upto"], s["end"]).alias("upto"))

    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], text.substr(done["upto"] + 1, F.length(text))))
