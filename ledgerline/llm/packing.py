"""Packing tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and one shorter piece
at the start; only the short pieces need packing. Longest first, each goes to the open
sequence after which the squared counts of open sequences per residual gap add up
to least (the sum-of-squares rule), which keeps all kinds of gaps at hand. A new
sequence is opened only if no open one has room. Pieces are dealt by hash into groups of
about ``PIECES_PER_GROUP``, each packed by one task, at a cost of a few unfilled
sequences per group.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe
from ledgerline.llm.common import staged

PIECES_PER_GROUP = 50_000
LETTERS_AT_ONCE = 1 << 20
#: A space after a letter: tokens never reach across the place between them.
BREAK = re.compile(r"[^\W_] ")
PIECE = "struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>"


class NativeEncoder(bpe.Encoder):
    """The same ids as its parent's, by compiled code and without memory of earlier words."""

    def __init__(self, vocabulary: bpe.Vocabulary):
        super().__init__(vocabulary)
        order = [*vocabulary.single, *vocabulary.merged]
        self.ids = np.array(order, "<u4")
        self.library = tiktoken.Encoding("native", pat_str=bpe.SPLIT.pattern, mergeable_ranks={vocabulary.bytes[t]: n for n, t in enumerate(order)}, special_tokens={})

    def _plain(self, text: str) -> bytes:
        parts, at = [], 0
        while at < len(text):
            end = BREAK.search(text, at + LETTERS_AT_ONCE)
            end = end.start() + 1 if end else len(text)
            parts.append(self.ids[self.library.encode_ordinary(text[at:end])].tobytes())
            at = end
        return b"".join(parts)


@lru_cache(maxsize=2)
def encoder(text: str) -> NativeEncoder:
    """One encoder per worker process and tokenizer file."""
    return NativeEncoder(bpe.Vocabulary(text))


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length (1 to ``capacity``)."""
    count = np.zeros(capacity + 1, np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        here = count[size:capacity]
        if here.any():
            # Squares change by twice this: one sequence leaves a gap's count, one joins that of the rest, if any.
            change = np.where(here > 0, count[:capacity - size] - here + 1.0, np.inf)
            if here[0]:
                change[0] = 0.5 - here[0]
            gap = size + int(change.argmin())
            count[gap] -= 1
            number = open_[gap].pop()
        else:
            gap, number = capacity, opened
            opened += 1
        sequence[k], offset[k] = number, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_[gap - size].append(number)
    return sequence, offset


def pieces(text: Column, tokenizer: str, end: int, capacity: int) -> Column:
    """The pieces of each text: its tokens and then ``end``, cut so that only the first piece may be short.

    ``tokenizer`` is the JSON text of a byte-level tokenizer file. A null text is empty.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(tokenizer)
    last = np.uint32(end).tobytes()

    @F.arrow_udf(f"array<{PIECE}>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = encoder(shared.value).encode
        found = []
        for text in texts:
            ids = encode(text.as_py()) + last
            size = len(ids) // 4
            bounds = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
            found.append([(k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))])
        return pa.array([[dict(zip(("piece", "start", "length", "ids_crc32"), p)) for p in ps] for ps in found],
                        pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return cut(text)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 2, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document goes: the key, the piece, ``sequence_id`` and ``offset``.

    Every row is packed, also null texts, repeated rows and null keys. Full
    pieces have sequences of their own, with negative numbers.
    """
    cut = docs.select(F.col(key), F.inline(pieces(F.col(text), tokenizer, end, capacity)))
    rows = staged(cut, "pieces")
    short = rows.filter(F.col("length") < capacity)
    groups = -(-short.count() // PIECES_PER_GROUP) or 1
    schema = f"{rows.schema.simpleString()[7:-1]},sequence_id:bigint,offset:bigint"

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        number = int(group["packing_group"].iloc[0])
        return group.drop(columns="packing_group").assign(sequence_id=(number << 32) + sequence, offset=offset)

    dealt = short.withColumn("packing_group", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(groups)))
    full = rows.filter(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.union(dealt.groupBy("packing_group").applyInPandas(packed, schema))
