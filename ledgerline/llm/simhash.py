"""Near-duplicates by SimHash fingerprints and Golay-code fuzzy keys.

A text's fingerprint has one bit for each bit position that is set in over half
of its shingles' hashes. Two texts are linked if their fingerprints differ in at
most ``MAX_DISTANCE`` bits.

The 64 bits are cut into three segments. The perfect binary Golay code of length
23 maps each segment to a codeword at most three bits away. Decoding a segment and all
its one-bit neighbours gives about five codewords, and segments that
differ in at most two bits have one of them in common. Four wrong bits leave two
segments with at most two between them: either one of these is intact, or
both have exactly one. A fingerprint therefore gets two kinds of keys:

* one segment as it is, with a codeword of another;
* a codeword each of two segments. As one bit changes the parity, only segments
  of even parity need all their codewords here, the others just their own.

Fingerprints with a common key are compared; no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import staged, unused
from ledgerline.llm.components import components

SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: Groups up to this size are compared position by position, larger ones by search from member to member.
SHORT_GROUP = 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of one text; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprints as signed 64-bit numbers."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


@cache
def _codewords() -> np.ndarray:
    """For every 23-bit word the number of the nearest codeword."""
    words = np.arange(1 << 23, dtype=np.uint32)
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * np.uint32(GOLAY << (bit - 11))
    flips = np.zeros(1 << 11, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            flips[rest[error]] = error
    return ((words ^ flips[rest]) >> 11).astype(np.uint16)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of an array of fingerprints: for every key the index of its fingerprint, and the key."""
    nearest = _codewords()
    parts, own, around, odd = [], [], [], []
    for start, width in SEGMENTS:
        part = ((prints >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.uint32)
        balls = nearest[part[:, None] ^ np.concatenate([[0], 1 << np.arange(width)]).astype(np.uint32)].astype(np.int32)
        balls.sort(axis=1)
        balls[:, 1:][balls[:, 1:] == balls[:, :-1]] = -1
        balls.sort(axis=1)
        balls = balls[:, -int((balls >= 0).sum(1).max(initial=1)):]
        parts.append(part.astype(np.int64))
        own.append(nearest[part].astype(np.int32))
        around.append(balls)
        odd.append(np.bitwise_count(part) & 1)
    rows, keys = [], []
    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        at, k = np.nonzero(around[j] >= 0)
        rows.append(at)
        keys.append(kind << 40 | parts[i][at] << 12 | around[j][at, k])
    for kind, (i, j) in enumerate(combinations(range(3), 2), 6):
        some = [np.where(odd[s][:, None] == 0, around[s], np.where(np.arange(around[s].shape[1]) == 0, own[s][:, None], -1)) for s in (i, j)]
        at, k, m = np.nonzero((some[0] >= 0)[:, :, None] & (some[1] >= 0)[:, None, :])
        rows.append(at)
        keys.append(kind << 40 | (odd[i] ^ odd[j]).astype(np.int64)[at] << 24 | some[0][at, k].astype(np.int64) << 12 | some[1][at, m])
    return np.concatenate(rows), np.concatenate(keys)


def _spanning(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join a group's members just as all links between them would."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            found, left = left[near], left[~near]
            reached.extend(found)
            yield from ((int(one), int(x)) for x in found)


def links_within(keys: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Links among fingerprints with equal keys, as rows of two fingerprints."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.concatenate([first, [len(keys)]]))
    found = []
    short = np.repeat(size <= SHORT_GROUP, size)
    for gap in range(1, SHORT_GROUP):
        a = np.flatnonzero(short[:-gap] & (keys[gap:] == keys[:-gap])) if len(keys) > gap else []
        if not len(a):
            break
        a = a[np.bitwise_count(prints[a] ^ prints[a + gap]) <= distance]
        found.append(np.stack([prints[a], prints[a + gap]], 1))
    for start, n in zip(first[size > SHORT_GROUP], size[size > SHORT_GROUP]):
        pairs = list(_spanning(np.unique(prints[start:start + n]), distance))
        found.append(np.array(pairs, np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.uint64)


def linked(prints: DataFrame, column: str = "print", distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints, enough to connect all that are connected."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"the keys find differences of at most {MAX_DISTANCE} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = fuzzy_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "print"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
        if held:
            keys, values = (np.concatenate(x) for x in zip(*held))
            pairs = links_within(keys, values.view(np.uint64), distance).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    different = prints.select(F.col(column).alias("print")).filter(F.col(column).isNotNull()).distinct()
    return different.mapInArrow(keyed, "key bigint, print bigint").repartition("key").mapInArrow(compared, "a bigint, b bigint").distinct()


def with_groups(rows: DataFrame, column: str = "print", name: str = "group") -> DataFrame:
    """``rows`` with the smallest fingerprint that each one's fingerprint reaches over links.

    ``rows`` is read more than once, so it should be a table. Equal fingerprints
    always share a group; a null fingerprint has none.
    """
    node = f"{name}_node"
    found = staged(components(linked(rows, column)).select(F.col("node").alias(node), F.col("root").alias(name)), "groups")
    return rows.join(found, rows[column] == found[node], "left").withColumn(name, F.coalesce(name, column)).drop(node)


def first_of_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest key.

    A null key comes last. Of repeated rows one stays. Null and blank texts
    share the fingerprint 0 and so form one group.

    Rows are known by 96 bits of hashes of key and text, so that no copy of the texts is
    written. Texts are shuffled once, for the join as for the removal of repeated rows.
    """
    marks = [unused(docs, f"simhash_{x}") for x in ("row", "check")]
    values = [F.xxhash64(key, text), F.hash(text, key)]
    narrow = docs.select(F.col(key).alias("key"), fingerprints(F.col(text)).alias("print"), *(v.alias(m) for m, v in zip(marks, values)))
    small = with_groups(staged(narrow, "fingerprinted"))
    first = small.groupBy("group").agg(F.min(F.struct(F.col("key").isNull(), "key", *marks)).alias("first"))
    kept = staged(first.select(*(F.col("first")[m].alias(m) for m in marks)), "kept-rows")
    marked = docs.withColumns(dict(zip(marks, values)))
    return marked.join(kept.hint("merge"), marks, "left_semi").dropDuplicates(marks).select(*docs.columns)
