"""Small document tables with the rows that jobs stumble over. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
_SYLLABLES = {"xx": ["ka", "to", "mi", "ren", "sol", "ba"], "yy": ["üsch", "grö", "fli", "zen", "wä", "pst"]}


def prose(seed: int, words: int, lang: str = "xx") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, one word, no letters, rare spaces, symbols, and one long text with a long word."""
    return [None, "", " \n\t ", "word", "12 34 !!", "a b  c\x1c d  e\r\n", "▁ <s> <|endoftext|> 漢字 🙂 \x00",
            prose(1, 30_000) + " " + "x" * 50_000]


def documents(spark: SparkSession, texts: list[str | None], langs=("xx",), sources=("a",), extra: bool = False) -> DataFrame:
    rows = [(k, t, langs[k % len(langs)], sources[k % len(sources)], len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # Columns that share names with results and with steps on the way.
    return docs.selectExpr("*", "'x' as n_words", "1 as score", "2 as row", "3 as component_id", "4 as size") if extra else docs
