"""A training corpus from raw documents: identified language, no near copies, no personal data, a mix of
sources by weight, and sampled pieces.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its result is written as
Parquet and read again as the next stage's input. All stages but the last return the columns of
``documents``; other columns are dropped. Each row is judged by its own text, whether or not others share its id,
and an empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.frames import documents, written
from meteoframe.llm.language_id import UNDETERMINED, identify_language
from meteoframe.llm.mixing import mixed_documents
from meteoframe.llm.near_duplicates import near_duplicates
from meteoframe.llm.pieces import decode_pieces, sample_pieces
from meteoframe.llm.pii import find_personal_data, masked
from meteoframe.operators.sizing import join_lookup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that are NULL or without a letter. Fills in missing languages, if any row names one to learn from."""
    told = F.col("lang_pred") != UNDETERMINED
    found = identify_language(docs, F.lit(True), keep=COLUMNS).filter(told | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(told, F.col("lang_pred")))).select(COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, the first in the table, of each group of near copies."""
    rows = written(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    copies = written(groups.filter(~F.col("kept")).select(F.col("doc_id").alias("row")), "near-copies")
    return join_lookup(rows, copies, "row", "left_anti").select(COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by the name of its kind, in each row by what its own text holds. Every document stays."""
    found = find_personal_data(docs, keep=COLUMNS)
    clean = F.when(F.size("spans") > 0, masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.withColumn("text", clean).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source up to its target; a document comes as often as the mix repeats it."""
    return mixed_documents(docs.select(COLUMNS))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds a sampled segmentation and the text decoded from it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Written in between, so that a task has one Python worker at a time.
    pieces = written(sample_pieces(docs, model, F.col("doc_id"), keep=["doc_id", "lang", "source"]), "sampled-pieces")
    return decode_pieces(pieces, model).withColumnRenamed("decoded", "text")


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("mixture", mixed),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
