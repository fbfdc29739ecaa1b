"""Scoring texts with a word n-gram model by deleted interpolation.

The probability of a word mixes three estimates: its share after the word before
it, its share of all words, and an equal share for every known word and one
unknown. How much each counts depends on how often the context was seen, and is learned
by expectation-maximisation on deleted counts: each learning document is judged by
the counts of all the others.

All counts are exact. Texts are held in blocks of documents. A block sends each
different n-gram once, sorted by hash, to the task that adds up its range of hashes,
and gets the totals back; frequent n-grams are no heavier than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bpe import Remembered
from ledgerline.llm.common import staged

TOKENS_PER_BLOCK = 1 << 19
TOKENS_PER_RANGE = 1 << 21
#: The end of a text; it also stands before the first word. No word contains white space.
END = b"\n"
CONTEXT_BUCKETS = 24
#: Probabilities are rounded to quarters of a power of two for learning the weights, and only there.
STEPS, FINEST = 4, 160
ROUNDS = 60

BLOCK = "keys array<bigint>, learns array<boolean>, sizes array<bigint>, words binary, tokens binary"


def _bytes_apart(values: np.ndarray) -> bytes:
    """Integers compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _together(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _stored(hashes: np.ndarray) -> bytes:
    return _bytes_apart(np.diff(hashes, prepend=np.uint64(0)))


def _hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_together(data, np.uint64), dtype=np.uint64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time: each may be large."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _blocks(docs: DataFrame, key: str, text: str, learns: Column) -> DataFrame:
    """Documents in blocks: their words as positions in the block's sorted list of word hashes."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = Remembered(lambda word: xxhash.xxh64_digest(word))
        end = digest[END]
        keys, learn, sizes, held, total = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            words, tokens = np.unique(np.frombuffer(b"".join(held), np.uint64), return_inverse=True)
            tokens = tokens.astype(np.uint16 if len(words) <= 1 << 16 else np.uint32)
            return pa.RecordBatch.from_arrays([
                pa.array([keys], pa.list_(pa.int64())), pa.array([learn], pa.list_(pa.bool_())), pa.array([sizes], pa.list_(pa.int64())),
                pa.array([_stored(words)]), pa.array([_bytes_apart(tokens)])], ["keys", "learns", "sizes", "words", "tokens"])

        for batch in batches:
            for k, t, flag in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (t.as_py() or "").encode("utf-8", "replace").lower().split()
                held.append(b"".join([*map(digest.__getitem__, words), end]))
                keys.append(k), learn.append(bool(flag)), sizes.append(len(words) + 1)
                total += len(words) + 1
                if total >= TOKENS_PER_BLOCK:
                    yield block()
                    keys, learn, sizes, held, total = [], [], [], [], 0
        if keys:
            yield block()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    return rows.mapInArrow(built, BLOCK).withColumn("block", F.monotonically_increasing_id())


@dataclass
class Tokens:
    """A block's tokens: the document, word and pair of words at each place."""

    sizes: np.ndarray
    doc: np.ndarray
    learns: np.ndarray
    words: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray


def _tokens(row: dict) -> Tokens:
    words = _hashes(row["words"])
    word = _together(row["tokens"], np.uint16 if len(words) <= 1 << 16 else np.uint32).astype(np.int64)
    sizes = np.array(row["sizes"], np.int64)
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[:1] = word[-1:]
    mixed = words[before] * np.uint64(0x9E3779B97F4A7C15) + words[word]
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    pairs, pair = np.unique(mixed ^ mixed >> np.uint64(29), return_inverse=True)
    return Tokens(sizes, np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.array(row["learns"], bool), sizes), words, word, before, pairs, pair)


def _sent(blocks: DataFrame, ranges: int) -> DataFrame:
    """Each block's different words (``kind`` 1) and pairs (2), by range of hashes, with their counts in learning documents."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(1 << 64) * k // ranges for k in range(1, ranges)], np.uint64)
        for row in _rows(batches):
            t = _tokens(row)
            for kind, hashes, at in ((1, t.words, t.word), (2, t.pairs, t.pair)):
                counts = np.bincount(at[t.learns], minlength=len(hashes)).astype(np.uint32)
                cuts = [0, *np.searchsorted(hashes, bounds), len(hashes)]
                parts = [(n, a, b) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(parts), pa.int64()), pa.array([kind] * len(parts), pa.int32()), pa.array([n for n, *_ in parts], pa.int32()),
                    pa.array([_stored(hashes[a:b]) for _, a, b in parts], pa.binary()), pa.array([_bytes_apart(counts[a:b]) for _, a, b in parts], pa.binary())],
                    ["block", "kind", "part", "hashes", "counts"])

    return blocks.mapInArrow(split, "block bigint, kind int, part int, hashes binary, counts binary")


def _added(group: pd.DataFrame) -> pd.DataFrame:
    """Totals over all blocks for each block's n-grams, and how many n-grams with a count each row is the first to hold."""
    hashes = [_hashes(h) for h in group["hashes"]]
    different, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    totals = np.bincount(at, np.concatenate([_together(c, np.uint32) for c in group["counts"]]), len(different)).astype(np.int64)
    ends = np.cumsum([len(h) for h in hashes])
    new = np.bincount(np.searchsorted(ends, first[totals > 0], side="right"), minlength=len(ends))
    return group[["block", "kind", "part"]].assign(totals=[_bytes_apart(totals[x]) for x in np.split(at, ends[:-1])], new=new)


@dataclass
class Model:
    """Learning tokens (``size``), different ones (``known``) and, per context bucket, the weights of the three estimates."""

    size: int
    known: int
    weights: np.ndarray | None = None


def _shares(pair: np.ndarray, before: np.ndarray, word: np.ndarray, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The context's bucket and the estimates from pairs and from words."""
    bucket = np.minimum(np.ceil(np.log2(before + 1)), CONTEXT_BUCKETS - 1).astype(np.int64)
    return bucket, pair / np.maximum(before, 1), word / np.maximum(size, 1)


def _own(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each place's n-gram occurs in its own document."""
    _, same, counts = np.unique(doc * (int(at.max(initial=0)) + 1) + at, return_inverse=True, return_counts=True)
    return counts[same]


def _deleted_cells(t: Tokens, word: np.ndarray, pair: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Learning tokens counted by bucket and rounded estimates, each without its own document's counts."""
    keep = t.learns
    doc = t.doc[keep]
    own = [_own(doc, at[keep]) for at in (t.pair, t.word)]
    seen = _own(doc, t.before[keep])
    bucket, by_pair, by_word = _shares(pair[t.pair[keep]] - own[0], np.maximum(word[t.before[keep]] - seen, 0), word[t.word[keep]] - own[1], model.size - t.sizes[doc])
    rounded = [np.where(p > 0, np.clip(1 + np.round(-STEPS * np.log2(np.maximum(p, 1e-300))), 1, FINEST - 1), 0).astype(np.int64) for p in (np.minimum(by_pair, 1), by_word)]
    return np.unique((bucket * FINEST + rounded[0]) * FINEST + rounded[1], return_counts=True)


def mixture(cells: np.ndarray, counts: np.ndarray, known: int) -> np.ndarray:
    """Weights per bucket by expectation-maximisation; one imagined token per estimate keeps every weight above zero."""
    bucket, pair, word = cells // FINEST ** 2, cells // FINEST % FINEST, cells % FINEST
    shares = np.stack([np.where(r > 0, 2.0 ** ((1 - r) / STEPS), 0) for r in (pair, word)] + [np.full(len(cells), 1 / (known + 1))])
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        parts = weights[bucket].T * shares
        parts *= counts / parts.sum(0)
        sums = np.stack([np.bincount(bucket, p, CONTEXT_BUCKETS) for p in parts], 1) + 1
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``learns`` is true.

    Words are cut at white space, with A to Z in lower case; each text has an end
    besides. Columns: ``key``, ``learns``, ``n_tokens``, ``n_known`` (tokens seen
    in learning), ``train_tokens``, ``base_score`` (words alone, half a count added to each)
    and ``score``. A null text is empty; every row is scored, repeated ones too.
    """
    blocks = staged(_blocks(docs, key, text, learns), "word-blocks")
    size = F.aggregate(F.zip_with("sizes", "learns", lambda n, x: F.when(x, n).otherwise(0)), F.lit(0).cast("long"), lambda a, n: a + n)
    sums = blocks.agg(F.sum(size).alias("learned"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("all")).first()
    ranges = -(-(sums.all or 1) // TOKENS_PER_RANGE)
    added = _sent(blocks, ranges).groupBy("kind", "part").applyInPandas(_added, "block bigint, kind int, part int, totals binary, new bigint")
    added = staged(added, "ngram-totals")
    model = Model(sums.learned or 0, added.filter("kind = 1").agg(F.sum("new")).first()[0] or 0)
    totals = added.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("kind", "part", "totals"))).alias("totals"))
    rows = blocks.join(totals, "block")

    def counts(row: dict) -> list[np.ndarray]:
        return [np.concatenate([_together(p["totals"], np.int64) for p in row["totals"] if p["kind"] == kind]) for kind in (1, 2)]

    def deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            cells, n = _deleted_cells(_tokens(row), *counts(row), model)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    cells = rows.mapInArrow(deleted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    model.weights = mixture(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), model.known)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            t = _tokens(row)
            word, pair = counts(row)
            bucket, by_pair, by_word = _shares(pair[t.pair], word[t.before], word[t.word], model.size)
            w = model.weights[bucket]
            mixed = np.log10(w[:, 0] * by_pair + w[:, 1] * by_word + w[:, 2] / (model.known + 1))
            base = np.log10((word[t.word] + 0.5) / (model.size + 0.5 * (model.known + 1)))
            sums = [np.bincount(t.doc, x, len(t.sizes)) for x in (word[t.word] > 0, base, mixed)]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["keys"], pa.int64()), pa.array(row["learns"], pa.bool_()), pa.array(t.sizes), pa.array(sums[0].astype(np.int64)),
                pa.array(np.full(len(t.sizes), model.size)), pa.array(sums[1]), pa.array(sums[2])],
                ["key", "learns", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return rows.mapInArrow(scored, "key bigint, learns boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
