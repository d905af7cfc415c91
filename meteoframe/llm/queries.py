"""The operators applied to the whole tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .fingerprints import fingerprint_documents
from .frames import documents, table
from .language_id import identify_language
from .language_model import score_texts
from .lexical_search import search
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .pieces import decode_pieces, sample_pieces
from .pii import KINDS, find_personal_data
from .quality_model import score_quality
from .quality_rules import judge_documents
from .token_files import read_token_files, token_checksums, write_token_files
from .top_products import top_products
from .whitening import whiten


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and adaptive verdict for each document."""
    return judge_documents(documents(spark, folder))


def fold(modulus: int):
    """Remainder of a checksum of the document id: the fold that decides what a model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; one third of the documents is held out from training."""
    docs = documents(spark, folder)
    return (identify_language(docs, fold(3) != 1)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; one fifth of the documents is held out from training."""
    scored = score_quality(documents(spark, folder), table(spark, folder, "labels"), fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes from each document."""
    return mix_sources(documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans as kind:start:end."""
    found = find_personal_data(documents(spark, folder))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:-1]],
                        F.sha2(listed("fixed").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of all documents and returns what they hold for each."""
    path = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_checksums(read_token_files(spark, path))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest inner products for one vector in a hundred, against all vectors."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document, and whether decoding gives its text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = decode_pieces(sample_pieces(documents(spark, folder), model, F.col("doc_id"), keep=["doc_id", "text"]), model)
    return pieces.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(documents(spark, folder), shingle_words=3, percent=85)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of each document; one fifth of the documents is held out from training."""
    scored = score_texts(documents(spark, folder), learn_from=fold(5) != 1, left_out=fold(5) == 0)
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened components of each embedding."""
    return whiten(table(spark, folder, "embeddings"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents and of edited ones."""
    return fingerprint_documents(documents(spark, folder))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search(documents(spark, folder), table(spark, folder, "benchmark"))
