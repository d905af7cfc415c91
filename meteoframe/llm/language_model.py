"""Text scores from an n-gram model with deleted interpolation.

The model predicts each word from those before it. Maximum-likelihood estimates of all orders are mixed;
how much each counts depends on how often its context occurred, and expectation-maximisation learns the
mixture from a part of the documents that the estimates leave out. Below the single words stands a model of
their spelling, which predicts each byte from the two before it, so a word that was never seen still has a
sensible probability. Beside it all stands a plain unigram score of whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import joined, map_batches, written
from .words import Words, mix

_SPACE, _END = 32, 10  # neither occurs in a word: one ends a word, the other a text
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Stands for the end of a text among the hashes of its words.
_END_WORD = np.uint64(0x656E64206F662074)
_START_WORD = np.uint64(0x7374617274206F66)
#: Most words in an n-gram, and odd factors for the words before the last.
ORDER = 3
_ODD = np.array([0xD1342543DE82EF95, 0xAF251AF3B0F025B5], np.uint64)
#: Text whose n-grams are looked up together, text whose bytes are worked on at once, and n-grams that a task adds up.
_BATCH_BYTES, _SLICE_BYTES, _RANGE_GRAMS, _LEAST_RANGES = 4 << 20, 1 << 19, 2_000_000, 64
#: Single words keep all bits of their hash, since their counts are reported. 48 bits tell longer n-grams apart.
_GRAM_BITS = ~np.uint64(0xFFFF)
#: Classes of the ratio between the estimates of two orders (0: none), and how many of them make a factor of e.
_RATIOS, _STEPS = 2001, 8


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Code of each symbol with the two before it, and how many symbols each text has."""
    lengths = words.ends - words.starts + 1
    upto = np.cumsum(lengths)
    source = np.arange(int(lengths.sum())) + np.repeat(words.starts - upto + lengths, lengths)
    symbols = _LOWER[words.data[np.minimum(source, max(0, len(words.data) - 1))]] if len(source) else np.zeros(0, np.uint8)
    symbols[upto - 1] = _SPACE
    text_ends = np.concatenate([[0], upto])[words.first[1:]]
    symbols = np.concatenate([[_END, _END], np.insert(symbols, text_ends, _END)]).astype(np.int32)
    codes = symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]
    sizes = np.diff(np.concatenate([[0], text_ends])) + 1
    starts = np.cumsum(sizes) - sizes
    codes[starts] = _END << 16 | _END << 8 | codes[starts] & 255
    return codes, sizes


def slices(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The words of some texts at a time, so that arrays with an entry for each byte stay small; with the first text's number."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield a, Words(texts.slice(a, b - a), lower=True)


@dataclass
class Interpolated:
    """log10 of each symbol's probability after two others, by classes of bytes (0: never seen)."""

    classes: np.ndarray
    table: np.ndarray

    def score(self, codes: np.ndarray) -> np.ndarray:
        of = self.classes
        return self.table[of[codes >> 16], of[codes >> 8 & 255], of[codes & 255]]


def _estimates(counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Estimates by order, uniform first, and the frequency class of each context of two symbols.

    Where a context never occurred, the estimate of the next lower order takes its place.
    """
    pairs, ones = counts.sum(0), counts.sum((0, 1))
    uniform = np.full(counts.shape, 1 / 256)
    def ratio(c: np.ndarray, lower: np.ndarray) -> np.ndarray:
        total = c.sum(-1, keepdims=True)
        return np.where(total > 0, c / np.maximum(total, 1), lower)
    first = ratio(ones, uniform[0, 0])
    second = ratio(pairs, first)
    third = ratio(counts, second)
    return [uniform, np.broadcast_to(first, counts.shape), np.broadcast_to(second, counts.shape), third], \
        np.log2(counts.sum(2) + 1).astype(int)


def interpolate(codes: np.ndarray, kept: np.ndarray, left_out: np.ndarray, rounds: int = 30) -> Interpolated:
    """Learns the mixture from counts left out and applies it to estimates from all counts."""
    seen = np.unique(np.concatenate([codes >> 16, codes >> 8 & 255, codes & 255]))
    classes = np.zeros(256, np.int64)
    classes[seen] = np.arange(1, len(seen) + 1)
    shape = (len(seen) + 1,) * 3
    place = classes[codes >> 16], classes[codes >> 8 & 255], classes[codes & 255]
    core, held = np.zeros(shape), left_out.astype(np.float64)
    core[place] = kept
    parts, bucket = _estimates(core)
    chances, of = np.array([p[place] for p in parts]), bucket[place[:2]]
    buckets = 64
    mixture = np.full((len(parts), buckets), 1 / len(parts))
    for _ in range(rounds):
        shares = mixture[:, of] * chances
        shares *= held / shares.sum(0)
        # A little of each keeps every probability above zero.
        mixture = np.array([np.bincount(of, s, buckets) for s in shares]) + np.array([[0.01], [0.01], [0.01], [0.01]])
        mixture /= mixture.sum(0)
    core[place] = kept + left_out
    parts, bucket = _estimates(core)
    return Interpolated(classes, np.log10(sum(m[bucket][:, :, None] * p for m, p in zip(mixture, parts))).astype(np.float32))


def _token_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, each text's end included, and the number of the text it belongs to."""
    return (np.insert(words.hashes, words.first[1:], _END_WORD),
            np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) + 1))


def _bytes(**columns) -> bytes:
    """Columns of equal length, compressed."""
    batch = pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _columns(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def word_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each order a hash of every token with those before it, and the text each token belongs to.

    The lowest bit is set for single words only.
    """
    tokens, text = _token_hashes(words)
    begins = np.concatenate([[True], text[1:] != text[:-1]])[:len(text)]
    grams, before, sums = [tokens | np.uint64(1)], tokens, tokens
    for order in range(1, ORDER):
        before = np.where(begins, _START_WORD, np.roll(before, 1))
        sums = sums + before * _ODD[order - 1]
        grams.append(mix(sums) & _GRAM_BITS)
    return np.array(grams), text


def all_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_grams`` of a whole column."""
    found = [(first, *word_grams(words)) for first, words in slices(texts)]
    return np.concatenate([g for _, g, _ in found], axis=1), np.concatenate([first + text for first, _, text in found])


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the greatest needs, which the first byte tells; most are small and compress well."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or counts.max(initial=0) < 1 << 8 * w)
    return bytes([width]) + zstandard.compress(counts.astype(f"<u{width}").tobytes(), 1)


def _counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed[1:]), f"<u{packed[0]}").astype(np.int64)


def _squeezed(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte by byte, first all the highest bytes: these repeat, and the lowest are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _hashes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _levels(tokens: pa.RecordBatch, total: int, texts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order how often every token's context occurred, and the token after it."""
    first = tokens.column("first").to_numpy(zero_copy_only=False)
    context = np.full(len(first), total)
    for order in range(ORDER):
        times = tokens.column(f"times{order}").to_numpy()
        yield context, times
        context = np.where(first, texts, np.roll(times, 1))


def _mixed(lower: np.ndarray, context: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithm of the chances of one order mixed with those of the order below."""
    weight = weights[_frequency(context)]
    with np.errstate(divide="ignore"):
        own = np.log(times / np.maximum(context, 1))
    return np.where(context > 0, np.logaddexp(np.log(weight) + own, np.log1p(-weight) + lower), lower)


def _frequency(context: np.ndarray) -> np.ndarray:
    return np.log2(context + 1).astype(int)


def learn_weights(cells: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weight of an order by frequency of the context, from counts of how its estimates compare with the order below."""
    held = np.zeros(64 * _RATIOS)
    held[cells] = times
    held = held.reshape(64, _RATIOS)
    ratio = np.exp((np.arange(_RATIOS) - _RATIOS // 2) / _STEPS)
    ratio[0] = 0
    weights = np.full(64, 0.5)
    for _ in range(rounds):
        own = weights[:, None] * ratio
        # A little of each keeps every probability above zero.
        weights = ((held * own / (own + 1 - weights[:, None])).sum(1) + 0.01) / (held.sum(1) + 0.02)
    return weights


def score_texts(docs: DataFrame, learn_from: Column, left_out: Column) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its size, a unigram score and the model's score.

    Tokens are the lower-cased words and one end. Counts come from every document where ``learn_from``
    holds; those of them where ``left_out`` holds teach the mixture. ``n_known``: tokens that occur in
    learned documents; ``train_tokens``: all tokens in these; ``base_score``: log10 of the smoothed
    unigram probability of all tokens; ``score``: log10 of the model's probability of the text. NULL and
    empty texts are an end alone. Repeated rows are scored one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.select("doc_id", F.when(learn_from, F.when(left_out, 2).otherwise(1)).otherwise(0).alias("part"), "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined(batches, _BATCH_BYTES):
            part, found, tokens = batch.column(1).to_numpy(), [], []
            for first, words in slices(batch.column(2)):
                codes, sizes = trigrams(words)
                of = np.repeat(part[first:first + len(sizes)], sizes)
                found += [(k, *np.unique(codes[of == k], return_counts=True)) for k in (1, 2)]
                tokens.append(np.diff(words.first) + 1)
            tokens = np.concatenate(tokens)
            seen, place = np.unique(np.concatenate([c for _, c, _ in found]), return_inverse=True)
            times, of = np.concatenate([t for _, _, t in found]), np.repeat([k for k, _, _ in found], [len(c) for _, c, _ in found])
            kept, times = (np.bincount(place, times * x, len(seen)).astype(np.int64) for x in (of == 1, of > 0))
            row = {"texts": _bytes(**dict(zip(batch.schema.names, batch.columns))), "tokens": int(tokens.sum()),
                   "kept_tokens": int(tokens[part == 1].sum()), "all_tokens": int(tokens[part > 0].sum()),
                   "kept_texts": int((part == 1).sum()), "all_texts": int((part > 0).sum()),
                   "codes": seen.astype(np.int64), "kept": kept, "times": times}
            yield pa.RecordBatch.from_pylist([row])

    sums = ["tokens", "kept_tokens", "all_tokens", "kept_texts", "all_texts"]
    packed = written(map_batches(chosen, pack, "texts binary, " + "".join(f"{c} bigint, " for c in sums)
                                 + "codes array<bigint>, kept array<bigint>, times array<bigint>")
                     .withColumn("batch", F.monotonically_increasing_id()), "text-batches")
    size, *totals = packed.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in sums]).first()
    kept_tokens, all_tokens, kept_texts, all_texts = totals
    # Three bytes make 16.7 million codes at most, whatever the size of the corpus.
    spelling = (packed.select(F.inline(F.arrays_zip("codes", "kept", "times"))).groupBy("codes")
                .agg(F.sum("kept").alias("kept"), F.sum("times").alias("times")).toPandas().sort_values("codes"))
    model = interpolate(spelling.codes.to_numpy(np.int64), spelling.kept.to_numpy(np.int64),
                        (spelling.times - spelling.kept).to_numpy(np.int64))

    # Word n-grams grow with the corpus. Each batch asks for its different ones, dealt out by ranges of their hashes.
    # The longest, about half of all, go separately, so that half as much is shuffled at a time.
    def count(step: int, orders: slice) -> DataFrame:
        ranges = max(_LEAST_RANGES, -(-size * len(range(ORDER)[orders]) // _RANGE_GRAMS))
        bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
                    rows = _columns(texts.as_buffer())
                    grams, text = all_grams(rows.column(2))
                    grams = grams[orders]
                    part = np.tile(rows.column(1).to_numpy()[text], len(grams))
                    grams, place = np.unique(grams.ravel(), return_inverse=True)
                    times = [np.bincount(place[part == k], minlength=len(grams)) for k in (1, 2)]
                    cuts = np.concatenate([[0], np.searchsorted(grams, bounds), [len(grams)]])
                    found = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(found), pa.int64()), pa.array([k for k, _, _ in found], pa.int64()),
                         pa.array([_squeezed(grams[a:b]) for _, a, b in found], pa.binary()),
                         *[pa.array([_narrow(t[a:b]) for _, a, b in found], pa.binary()) for t in times]],
                        ["batch", "range", "grams", "kept", "left_out"])

        def add_up(table: pa.Table) -> pa.Table:
            asked = [_hashes(g) for g in table.column("grams").to_pylist()]
            grams, place = np.unique(np.concatenate(asked), return_inverse=True)
            kept, left = (np.bincount(place, np.concatenate([_counts(t) for t in table.column(k).to_pylist()])).astype(np.int64)
                          for k in ("kept", "left_out"))
            words = int(((grams & np.uint64(1) > 0) & (kept + left > 0)).sum())
            ends = np.cumsum([len(a) for a in asked])
            answers = {name: pa.array([_narrow(counts[p]) for p in np.split(place, ends[:-1])], pa.binary())
                       for name, counts in (("kept", kept), ("times", kept + left))}
            return pa.table({"batch": table.column("batch"), "step": pa.array([step] * len(asked), pa.int32()),
                             "range": table.column("range"), **answers, "words": pa.array([words] + [0] * (len(asked) - 1), pa.int64())})

        asked = map_batches(packed.select("batch", "texts"), ask, "batch bigint, range bigint, grams binary, kept binary, left_out binary")
        return written(asked.groupBy("range").applyInArrow(
            add_up, "batch bigint, step int, range bigint, kept binary, times binary, words bigint"), "gram-counts")

    steps = [slice(0, ORDER - 1), slice(ORDER - 1, ORDER)]
    answers = reduce(DataFrame.unionByName, [count(k, orders) for k, orders in enumerate(steps)])
    distinct = answers.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    by_batch = answers.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("step", "range", "kept", "times"))).alias("answers"))
    answered = packed.select("batch", "texts").join(by_batch, "batch").select("texts", "answers")

    def look_up(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]]:
        """Texts with the number of each token's text, and for every token its spelling's chance and the counts of its n-grams."""
        for batch in batches:
            for texts, answer in zip(batch.column(0), batch.column(1)):
                rows, parts, spelled, counts = _columns(texts.as_buffer()), answer.as_py(), [], []
                grams, text = all_grams(rows.column(2))
                for step, orders in enumerate(steps):
                    place = np.unique(grams[orders].ravel(), return_inverse=True)[1].reshape(grams[orders].shape)
                    counts += list(np.concatenate([_counts(p[name]) for p in parts if p["step"] == step])[place])
                for _, words in slices(rows.column(2)):
                    symbols = np.insert(words.ends - words.starts + 1, words.first[1:], 1)
                    spelled.append(np.add.reduceat(model.score(trigrams(words)[0]), np.cumsum(symbols) - symbols) * np.log(10))
                first = np.concatenate([[True], text[1:] != text[:-1]])
                yield rows, text, pa.record_batch({"first": first, "spelled": np.concatenate(spelled).astype(np.float32),
                                                   **{f"times{k}": c for k, c in enumerate(counts)}})

    def hold_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, tokens in look_up(batches, "kept"):
            held = tokens.filter(pa.array(rows.column(1).to_numpy()[text] == 2))
            yield pa.record_batch({"held_out": pa.array([_bytes(**dict(zip(held.schema.names, held.columns)))], pa.binary())})

    held_out = written(map_batches(answered, hold_out, "held_out binary"), "held-out-tokens")

    # From the lowest order up: how an order's estimates compare with the mixture below is all that its weights depend on.
    weights: list[np.ndarray] = []
    for _ in range(ORDER):
        def compare(batches: Iterator[pa.RecordBatch], below: list[np.ndarray] = list(weights)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for held in batch.column(0):
                    tokens = _columns(held.as_buffer())
                    chance, levels = tokens.column("spelled").to_numpy().astype(np.float64), _levels(tokens, kept_tokens, kept_texts)
                    for known in below:
                        chance = _mixed(chance, *next(levels), known)
                    context, times = next(levels)
                    of = times > 0
                    ratio = np.zeros(len(times), int)
                    ratio[of] = np.clip(np.round((np.log(times[of] / context[of]) - chance[of]) * _STEPS) + _RATIOS // 2, 1, _RATIOS - 1)
                    cells, counts = np.unique((_frequency(context) * _RATIOS + ratio)[context > 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "times"])

        cells = (map_batches(held_out, compare, "cell bigint, times bigint")
                 .groupBy("cell").agg(F.sum("times").alias("times")).toPandas())
        weights.append(learn_weights(cells.cell.to_numpy(np.int64), cells.times.to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, tokens in look_up(batches, "times"):
            chance = tokens.column("spelled").to_numpy().astype(np.float64)
            for level, known in zip(_levels(tokens, all_tokens, all_texts), weights):
                chance = _mixed(chance, *level, known)
            times, sizes = tokens.column("times0").to_numpy(), np.bincount(text)
            starts = np.cumsum(sizes) - sizes
            base = np.add.reduceat(np.log10(times + 0.5), starts) - sizes * np.log10(all_tokens + 0.5 * (distinct + 1))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes), pa.array(np.add.reduceat((times > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(sizes), all_tokens)), pa.array(base), pa.array(np.add.reduceat(chance, starts) / np.log(10))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return written(map_batches(answered, score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                               "base_score double, score double"), "text-scores")
