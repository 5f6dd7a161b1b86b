"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

A token table is a Parquet folder whose rows are segments of a few megabytes. A segment holds the
ids of some consecutive documents as one little-endian array and the documents' ends as an Elias-Fano
code: the low bits of each end as they are, the high bits as gaps in unary. That takes about
``2 + log2(ids per document)`` bits a document, and a select structure over the unary part returns any
boundary without a table of 64-bit offsets. Documents are in ascending order of their ids over the
whole table, and Spark's committer makes each file appear whole or not at all.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.token_counts import tokenizer_text
from adlens.llm.words import NOT_SPACE, WordSlots, Words, blocks
from adlens.session import work_folder

SEGMENT = "shard int, shard_start long, n_ids long, id_bytes int, low_bits int, low binary, high binary, ids binary"


def encode_ends(ends: np.ndarray) -> tuple[int, bytes, bytes]:
    """Elias-Fano code of ascending numbers: the count of low bits, the low bits, the unary high bits."""
    n, limit = len(ends), int(ends[-1]) if len(ends) else 0
    low_bits = max(0, (limit // max(n, 1)).bit_length() - 1)
    low = (ends[:, None] >> np.arange(low_bits)) & 1
    high = np.zeros((limit >> low_bits) + n + 1, np.uint8)
    high[(ends >> low_bits) + np.arange(n)] = 1
    return low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()


class Ends:
    """Select structure over an Elias-Fano code: a running count of ones for each 64 bits."""

    def __init__(self, low_bits: int, low: bytes, high: bytes):
        self.low_bits, self.low = low_bits, np.frombuffer(low, np.uint8)
        self.words = np.frombuffer(high + bytes(-len(high) % 8), np.uint8).reshape(-1, 8)
        ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.uint32)
        self.before = np.cumsum(ones, dtype=np.uint32) - ones
        self.count = int(ones.sum())

    def select(self, which: np.ndarray) -> np.ndarray:
        """The ends with these numbers (from 0)."""
        word = np.searchsorted(self.before, which, "right") - 1
        ones = np.cumsum(np.unpackbits(self.words[word], axis=1, bitorder="little"), axis=1)
        bit = np.argmax(ones > (which - self.before[word])[:, None], axis=1)
        high = (64 * word + bit - which) << self.low_bits
        at = which[:, None] * self.low_bits + np.arange(self.low_bits)
        return high + (((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


class Encoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    Words are cut at ASCII white space, which no token spans: the ids of a text are those of its words.
    """

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.library = Tokenizer.from_str(text)
        self.slots = WordSlots()
        self._reset()

    def _reset(self) -> None:
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and where each text ends."""
        slot, new = self.slots.find(words, self._reset) if len(words) else (np.zeros(0, np.int64), [])
        if len(new):
            found = [e.ids for e in self.library.encode_batch_fast(words.strings(new), add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))])
        lengths = self.lengths[slot]
        begins = np.concatenate([[0], np.cumsum(lengths)])
        ends = begins[words.first[1:]] + np.arange(1, len(words.first))
        ids = np.full(begins[-1] + len(ends), end_id, np.uint32)
        kept = np.ones(len(ids), bool)
        kept[ends - 1] = False
        ids[kept] = self.ids[np.repeat(self.starts[slot] - begins[:-1], lengths) + np.arange(begins[-1])]
        return ids, ends


encoder = lru_cache(maxsize=1)(Encoder)


def _segments(text, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, start, shard = encoder(text.value), 0, TaskContext.get().partitionId()
    id_bytes = 2 if max(model.library.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    for batch in batches:
        for row, to, words in blocks(batch.column(1), NOT_SPACE):
            ids, ends = model.encode(words, end_id)
            low_bits, low, high = encode_ends(ends)
            documents = pa.ListArray.from_arrays(pa.array([0, to - row], pa.int32()), batch.column(0).slice(row, to - row))
            values = [shard, start, len(ids), id_bytes, low_bits, low, high, ids.astype(f"<u{id_bytes}").tobytes()]
            columns = [pa.array([v], t) for v, t in zip(values, [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([documents, *columns], ["documents", *(f.split()[0] for f in SEGMENT.split(", "))])
            start += len(ids)


def write_token_table(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids at ``path`` in ascending order
    of the documents' ids (NULL ids first; rows with one id in the order of their texts).

    NULL and empty texts are one ``end_id``. Repeated rows are written each; other columns are not read.
    """
    text = tokenizer_text(docs.sparkSession, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(lambda batches: _segments(text, end_id, batches), f"documents array<{kind}>, {SEGMENT}").write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, row in enumerate(batch.select(["shard", "shard_start", "id_bytes", "low_bits", "low", "high", "ids"]).to_pylist()):
            boundaries = Ends(row["low_bits"], row["low"], row["high"])
            ends = boundaries.select(np.arange(boundaries.count))
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            ids = memoryview(np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").view(np.uint8))
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            columns = [batch.column("documents")[i].values, pa.array(np.full(len(ends), row["shard"], np.int32)), pa.array(starts + row["shard_start"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "shard", "at", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """For each document of a token table its id, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (of the ids as 32-bit little-endian numbers)."""
    table = spark.read.parquet(path)
    kind = table.schema["documents"].dataType.elementType.simpleString()
    # One row for each file's shard: as many as the table had partitions when it was written.
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect()
    before, starts = 0, {}
    for shard, n in sorted(map(tuple, shards)):
        starts[shard] = before
        before += n
    offsets = spark.createDataFrame(list(starts.items()), "shard int, before long")
    found = table.mapInArrow(_documents, f"id {kind}, shard int, at long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), "shard").select(F.col("id").alias(id_column), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """The ids of each document of a token table: its id and ``token_ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["id_bytes", "low_bits", "low", "high", "ids"]).to_pylist()):
                boundaries = Ends(row["low_bits"], row["low"], row["high"])
                ends = boundaries.select(np.arange(boundaries.count))
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("documents")[i].values, lists], ["id", "token_ids"])

    table = spark.read.parquet(path)
    kind = table.schema["documents"].dataType.elementType.simpleString()
    return table.mapInArrow(cut, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column)


def encode_and_index(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Write ``docs`` as a token table in the shared work folder and return its index."""
    path = f"{work_folder(docs.sparkSession, 'token-table')}/ids"
    write_token_table(docs, path, id_column)
    return read_token_index(docs.sparkSession, path, id_column)


def document_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into a token table and read its index back."""
    return encode_and_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
