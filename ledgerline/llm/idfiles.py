"""Token ids of a corpus in compressed files that can be read in parallel.

Ids are coded by a range asymmetric numeral system with one static table of
frequencies for all files. Documents lie in ascending order of their key, in
blocks of whole documents. Each block is coded on its own, by many interleaved
states at once, and carries what a reader needs to start there: the number of ids before it,
its states and a checksum. Files are Parquet tables with a block per row, so any
task can take any block.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bpe import Remembered, byte_letters
from ledgerline.llm.common import staged

PRECISION = 20
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
IDS_PER_BLOCK = 1 << 18
IDS_PER_STATE = 256
MAX_STATES = 4096
#: Up to this letter, text is the same before and after Unicode normalisation.
LAST_LATIN = "\u024f"


def frequencies(counts: np.ndarray, precision: int = PRECISION) -> np.ndarray:
    """Counts scaled to add up to 2 ** ``precision``, at least 1 for each id that occurs."""
    total, room = int(counts.sum()), 1 << precision
    if np.count_nonzero(counts) > room:
        raise ValueError(f"more different ids than {room}")
    scaled = np.where(counts > 0, np.maximum(counts * (room / max(total, 1)), 1), 0).astype(np.int64)
    rest = room - int(scaled.sum())
    if rest > 0 and total:
        scaled[int(scaled.argmax())] += rest
    order = np.argsort(-scaled, kind="stable")
    while rest < 0:
        large = order[scaled[order] > 1]
        take = np.minimum(scaled[large] - 1, -(rest // len(large)))
        take = np.minimum(take, np.maximum(-rest - (np.cumsum(take) - take), 0))
        scaled[large] -= take
        rest += int(take.sum())
    return scaled


class Coder:
    """Codes arrays of ids by a table of frequencies."""

    def __init__(self, table: np.ndarray, precision: int = PRECISION):
        self.precision = np.uint64(precision)
        self.size = table.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(table)[:-1]]).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, ids: np.ndarray) -> bytes:
        """The number of states, the final states, then the words in the order a reader needs them."""
        lanes = int(min(max(len(ids) // IDS_PER_STATE, 1), MAX_STATES))
        states = np.full(lanes, LOW, np.uint64)
        words = []
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes) if len(ids) else ():
            now = ids[at:at + lanes]
            x, size = states[:len(now)], self.size[now]
            full = x >= size << (np.uint64(63) - self.precision)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> HALF, x)
            share, rest = np.divmod(x, size)
            states[:len(now)] = (share << self.precision) + rest + self.start[now]
        return np.uint32(lanes).tobytes() + states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, data: bytes, count: int) -> np.ndarray:
        """The ``count`` ids that :meth:`encode` was given."""
        lanes = int(np.frombuffer(data, "<u4", 1)[0])
        states = np.frombuffer(data, "<u8", lanes, 4).astype(np.uint64)
        words = np.frombuffer(data, "<u4", -1, 4 + 8 * lanes).astype(np.uint64)
        ids, read, mask = np.empty(count, np.uint32), 0, np.uint64((1 << int(self.precision)) - 1)
        for at in range(0, count, lanes):
            x = states[:min(lanes, count - at)]
            slot = x & mask
            now = self.owner[slot]
            ids[at:at + len(x)] = now
            x = self.size[now] * (x >> self.precision) + slot - self.start[now]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << HALF | words[read:read + len(low)]
            read += len(low)
            states[:len(x)] = x
        return ids


class Words(Remembered):
    """Ids by word, as the tokenizers library gives them, for vocabularies that drop white space and case.

    Latin words are cut into pieces here, by the pattern of the tokenizer file, and
    the library's model encodes each different piece once. Other words, whose letters may
    need normalising, and possible special tokens pass through the whole library.
    """

    def __init__(self, text: str):
        super().__init__(self._ids)
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.pieces = regex.compile(json.loads(text)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def _ids(self, word: str) -> bytes:
        if not word.isascii() and max(word) > LAST_LATIN or "<" in word:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        small = word.lower()
        if not small.isalpha():
            pieces = [small[:-1], small[-1]] if small[:-1].isalpha() and small[-1] in ".," else self.pieces(small)
            if pieces != [word]:
                return b"".join([self[piece] for piece in pieces])
        elif small != word:
            return self[small]
        letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()


@lru_cache(maxsize=2)
def word_encoder(text: str) -> Words:
    """One encoder per worker process and tokenizer file."""
    return Words(text)


def _blocks(docs: DataFrame, tokenizer: str, key: str, text: str, end: int) -> DataFrame:
    """Documents by ascending key in blocks: keys, sizes and ids. Repeated keys go by text, null keys come first."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    last = np.uint32(end).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(shared.value)
        keys, sizes, held, total = [], [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([keys], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([total]), pa.array([b"".join(held)])], ["keys", "sizes", "total", "ids"])

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join([*map(words.__getitem__, (t.as_py() or "").split(" ")), last])
                keys.append(k), sizes.append(len(ids) // 4), held.append(ids)
                total += len(ids) // 4
                if total >= IDS_PER_BLOCK:
                    yield block()
                    keys, sizes, held, total = [], [], [], 0
        if keys:
            yield block()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    return ordered.mapInArrow(encoded, "keys array<bigint>, sizes array<bigint>, total bigint, ids binary").withColumn("block", F.monotonically_increasing_id())


def _counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary, whatever the size of the corpus."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                more = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                counts, more = (counts, more) if len(counts) >= len(more) else (more, counts)
                counts[:len(more)] += more
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    rows = blocks.select("ids").mapInArrow(counted, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_ids(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 1) -> None:
    """Write the ids of all documents, each followed by ``end``, to the new folder ``path``.

    ``blocks`` holds the coded blocks, ``table`` the frequencies. A null text is empty.
    """
    spark = docs.sparkSession
    blocks = staged(_blocks(docs, tokenizer, key, text, end), "token-blocks")
    table = frequencies(_counts(blocks))
    shared = spark.sparkContext.broadcast(table)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            ids = [b.as_buffer() for b in batch.column("ids")]
            data = pa.array([coder.encode(np.frombuffer(b, "<u4")) for b in ids], pa.binary())
            check = pa.array([zlib.crc32(b) for b in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "keys", "sizes", "total")), check, data], ["block", "keys", "sizes", "total", "checksum", "data"])

    part = F.shiftright("block", 33)
    sizes = blocks.select("block", "total", part.alias("part"))
    parts = sizes.groupBy("part").agg(F.sum("total").alias("in_part"))
    before = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    within = F.sum("total").over(Window.partitionBy("part").orderBy("block")) - F.col("total")
    starts = staged(sizes.withColumn("within", within).join(before, "part").select("block", (F.col("before") + F.col("within")).alias("start")), "block-starts")
    rows = blocks.mapInArrow(coded, "block bigint, keys array<bigint>, sizes array<bigint>, total bigint, checksum bigint, data binary")
    rows.join(starts, "block").write.parquet(f"{path}/blocks")
    spark.createDataFrame([(table.astype("<u4").tobytes(),)], "frequencies binary").write.parquet(f"{path}/table")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ``key``, the number of ids before it (``start``), and its ``ids`` as packed unsigned 32-bit integers.

    A block whose ids do not match its checksum raises an error.
    """
    shared = spark.sparkContext.broadcast(np.frombuffer(spark.read.parquet(f"{path}/table").first().frequencies, "<u4").astype(np.int64))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for r in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                ids = coder.decode(r["data"], r["total"]).astype("<u4").tobytes()
                if zlib.crc32(ids) != r["checksum"]:
                    raise ValueError(f"block {r['block']} is damaged")
                ends = np.cumsum(r["sizes"])
                begins = ends - r["sizes"]
                yield pa.RecordBatch.from_arrays([pa.array(r["keys"], pa.int64()), pa.array(begins + r["start"]), pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary())], ["key", "start", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decoded, "key bigint, start bigint, ids binary")
