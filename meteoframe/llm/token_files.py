"""Token ids of documents in Parquet files, laid out for selective reading.

Ids are a list column with dictionary encoding; counts and positions lie beside them, so a reader
that wants only these never touches the ids. Row groups are small and pages carry an index, so a
filter on ``doc_id`` reads the pages that hold those documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.sizing import join_lookup
from .frames import map_batches

#: Bytes of a row group and of a page before compression. Ids repeat, so they take a dictionary;
#: positions only grow, so they take differences.
LAYOUT = {
    "compression": "zstd", "parquet.block.size": 32 << 20, "parquet.page.size": 256 << 10,
    "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#position": "false", "parquet.enable.dictionary#doc_id": "false",
}

#: Byte-level BPE never joins characters across these places: in front of the space before a word,
#: and around longer white space.
_PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: White space on which regular-expression engines differ. Texts that hold some are encoded whole.
_RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different word once while it's remembered."""

    def __init__(self, tokenizer: str, most: int = 1_200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(k) or "")
                                     for k in range(self.tokenizer.get_vocab_size())], np.int64)
        self.known: dict[str, bytes] = {}
        self.most = most

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [[t] if _RARE_SPACE.search(t) else _PIECE.findall(t) for t in texts]
        new = list({p for row in pieces for p in row}.difference(self.known))
        if new:
            found = self.tokenizer.encode_batch_fast([new], is_pretokenized=True, add_special_tokens=False)[0]
            ids = np.array(found.ids, "<u4").tobytes()
            # Each character of a byte-level token stands for one byte, which tells where words end.
            covered = np.cumsum(self.token_bytes[found.ids])
            ends = (np.searchsorted(covered, np.cumsum([len(p.encode()) for p in new])) + 1) * 4
            self.known.update((p, ids[a:b]) for p, a, b in zip(new, [0, *ends[:-1].tolist()], ends.tolist()))
        out = [b"".join(map(self.known.__getitem__, row)) for row in pieces]
        if len(self.known) > self.most:  # the words met first are the most frequent ones
            for p in list(islice(reversed(self.known), len(self.known) - self.most * 3 // 4)):
                del self.known[p]
        return out


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordwiseEncoder:
    """One encoder for all tasks of a worker process, so that each finds the words known that others met."""
    return WordwiseEncoder(tokenizer)


def _list_array(values: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) // 4 for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), "<i4")))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encodes every row of ``docs`` (doc_id, text) and writes ids in ascending order of ``doc_id``.

    Each document ends with ``end_id``; NULL and empty texts are that id alone. NULL ids come first,
    rows that repeat an id lie side by side. Columns: doc_id, part (number of the file), position (ids
    before the document in its file), n_tokens, ids.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file).to_str()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, position = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [x + end for x in words.encode([t or "" for t in batch.column(1).to_pylist()])]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            before = position + np.cumsum(sizes) - sizes
            position += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(before), pa.array(sizes),
                 _list_array(ids)], ["doc_id", "part", "position", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", F.xxhash64("text")]  # rows that repeat an id may take several files
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (map_batches(ordered, run, f"doc_id {kind}, part int, position bigint, n_tokens bigint, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each document."""
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    return (join_lookup(files, starts, "part")
            .select("doc_id", (F.col("first") + F.col("position")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``: CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    names = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(names))
            data, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), np.cumsum(ids.value_lengths().to_numpy()) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    schema = ", ".join([f"{n} {tokens.schema[n].dataType.simpleString()}" for n in names] + ["ids_crc32 bigint"])
    return map_batches(tokens.select(*names, "ids"), run, schema)
