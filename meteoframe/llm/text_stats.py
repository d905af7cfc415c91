"""Counts over a whole text, taken in one pass over its bytes, words and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import map_batches
from .words import Words, ngram_hashes

#: Length in words of the windows whose repetition within a text is measured.
WINDOW = 8

#: Counts in the order in which ``count_text`` returns them.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_upper", "n_letters", "n_digits", "n_punctuation", "n_wide_chars"]

_IS = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in {
    "space": b" \t\n\r\x0b\x0c",
    "symbol": b"#*$%&|<>",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "punctuation": b"!?.,;:\"'()[]{}",
}.items()}
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def covered_by_repeats(hashes: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    windows = ngram_hashes(hashes, width)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    change = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, repeated))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int((np.cumsum(change) > 0).sum())


def count_text(data: bytes, hashes: np.ndarray) -> tuple[int, ...]:
    """The ``COUNTS`` of one text, given its UTF-8 bytes and the hashes of its words."""
    of_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    total = lambda kind: int(of_byte[_IS[kind]].sum())
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    ordered = np.sort(hashes)
    return (len(hashes), len(data) - int(of_byte[_CONTINUATION].sum()) - total("space"), total("symbol"),
            len(lines) - len(set(lines)), covered_by_repeats(hashes), len(lines),
            int((ordered[1:] != ordered[:-1]).sum()) + min(1, len(ordered)), total("upper"),
            total("upper") + total("lower"), total("digit"), total("punctuation"), int(of_byte[0xC0:].sum()))


def text_stats(df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``COUNTS`` of column ``text`` as longs, beside the columns to keep. NULL counts as ''."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(len(keep)))
            rows = [count_text(words.text(k), words.of(k)) for k in range(len(batch))]
            counts = np.array(rows, np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keep)] + [pa.array(counts[:, k]) for k in range(len(COUNTS))],
                keep + COUNTS)

    chosen = df.select(*keep, "text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1]]
                       + [f"{c} bigint" for c in COUNTS])
    return map_batches(chosen, run, schema)
