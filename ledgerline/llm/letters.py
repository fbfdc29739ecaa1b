"""Languages by the passages of up to three letters that all labelled texts hold.

Spark counts the passages of every labelled text, each in one of ``BUCKETS``
buckets. How likely a letter follows the two before it, in a language, is their
share there, mixed with the shares of shorter passages. The language that needs
the fewest bits for a text wins. How many bits its own texts need follows from
all of them, each half of the texts measured by the counts of the other.

What a language takes in memory depends on its different passages, which the
buckets bound, and not on its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language

BUCKETS = 1 << 16
ORDERS = 3
#: Texts are taken in parts of so many letters, and so many letters at a time.
PART = 1 << 19

#: How often a passage must be met for its own share to count as much as that of its shorter end.
TRUST = 4.0
#: The share of letters that a language is taken to borrow from anywhere.
BORROWED = 0.01

#: A text may need so many times the bits of nearly all texts of its language.
NEARLY_ALL = 0.95
TOLERANCE = 1.4


@dataclass(frozen=True)
class Passages:
    """For each language, the buckets in use with their counts in either half of its texts."""

    languages: dict[str, tuple[np.ndarray, np.ndarray]]

    def table(self, lang: str, without: int | None = None) -> np.ndarray:
        """Counts by order and bucket, of one half only if the other is left out."""
        buckets, counts = self.languages[lang]
        table = np.zeros(ORDERS * BUCKETS, np.float32)
        table[buckets] = counts.sum(axis=0) if without is None else counts[1 - without]
        return table


@cache
def letter_or_not() -> np.ndarray:
    return language.letter_classes([]) != language.SPACE


def encode(text: str) -> np.ndarray:
    """Code points of a text in lower case, runs of anything but letters as one 0, with 0 twice in front."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([np.zeros(1, np.uint32), np.where(letter_or_not()[codes], codes, 0)])
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    return np.concatenate([np.zeros(1, np.uint32), codes])


def buckets(codes: np.ndarray) -> np.ndarray:
    """The buckets of the passages of one, two and three letters that end at each letter."""
    found, mixed = np.empty((ORDERS, len(codes)), np.int32), codes.copy()
    for k in range(ORDERS):
        if k:
            mixed[k:] = mixed[k:] * np.uint32(0x01000193) + codes[:-k]
        found[k] = ((mixed * np.uint32(0x9E3779B1)) >> np.uint32(16)) + np.uint32(k * BUCKETS)
    return found


def bits(found: np.ndarray, table: np.ndarray) -> np.ndarray:
    """What each letter costs under a language with the counts ``table``."""
    seen = table[found]
    letters = max(float(table[:BUCKETS].sum(dtype=np.float64)), 1.0)
    share = seen[0] * np.float32((1 - BORROWED) / letters) + np.float32(BORROWED / BUCKETS)
    for k in range(1, ORDERS):
        before = np.concatenate([[np.float32(0)], seen[k - 1, :-1]])
        share = (seen[k] + np.float32(TRUST) * share) / (np.maximum(before, seen[k]) + np.float32(TRUST))
    return -np.log2(share)


def parts(texts: list[str | None], wanted: list) -> Iterator[tuple[object, list[int], list[np.ndarray]]]:
    """The texts' letters, at most about ``PART`` at a time: what they are wanted for, the texts' numbers and letters."""
    waiting: dict = {}
    size = 0
    for number, (text, reason) in enumerate(zip(texts, wanted)):
        for start in range(0, len(text or ""), PART):
            numbers, codes = waiting.setdefault(reason, ([], []))
            numbers.append(number)
            codes.append(encode(text[start:start + PART]))
            size += len(codes[-1])
            if size >= PART:
                yield from ((r, *w) for r, w in waiting.items())
                waiting, size = {}, 0
    yield from ((r, *w) for r, w in waiting.items())


def half(text: Column) -> Column:
    """The half that a text belongs to; copies share it."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Passages:
    """Count the passages of every text with a label; labels without a letter are left out."""
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), half(F.col(text)).alias("half"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = list(zip(batch["lang"].to_pylist(), batch["half"].to_pylist()))
            for (name, part), _, codes in parts(batch["text"].to_pylist(), owners):
                counts = np.bincount(buckets(np.concatenate(codes)).ravel(), minlength=ORDERS * BUCKETS)
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(counts[used])], ["lang", "half", "bucket", "n"])

    counted = known.mapInArrow(count, "lang string, half int, bucket int, n long").groupBy("lang", "bucket")
    sums = counted.agg(*(F.sum(F.when(F.col("half") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)))
    rows = sums.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n0", "n1")).alias("all"))
    found = {}
    for batch in rows.select("lang", "all.bucket", "all.n0", "all.n1").toArrow().to_batches():
        for k, name in enumerate(batch["lang"].to_pylist()):
            used, first, second = (batch[c][k].values.to_numpy() for c in ("bucket", "n0", "n1"))
            found[name] = (used.astype(np.int32), np.stack([first, second]).astype(np.float32))
    return Passages(dict(sorted(found.items())))


def limits(docs: DataFrame, model: Passages, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """The bits per letter up to which a text counts as written in each language.

    They follow from what each of its texts needs by the counts of the half that the text is
    not in. Languages whose texts are all in one half have no limit.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def needed(texts: pa.Array, labels: pa.Array, halves: pa.Array) -> pa.Array:
        cost, sizes = np.zeros(len(texts)), np.zeros(len(texts))
        for (name, part), numbers, codes in parts(texts.to_pylist(), list(zip(labels.to_pylist(), halves.to_pylist()))):
            if name in shared.value.languages and (table := shared.value.table(name, without=part)).any():
                add(cost, sizes, numbers, codes, [table])
        return pa.array(cost / np.maximum(sizes, 1), pa.float64(), mask=sizes == 0)

    known = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    own = known.select(F.col(lang).alias("lang"), F.round(needed(F.col(text), F.col(lang), half(F.col(text))), 2).alias("bits"))
    nearly_all = own.filter(F.col("bits").isNotNull()).groupBy("lang").agg(F.percentile("bits", F.lit(NEARLY_ALL)).alias("bits"))
    return {r.lang: TOLERANCE * r.bits for r in nearly_all.collect()}


def add(cost: np.ndarray, sizes: np.ndarray, numbers: list[int], codes: list[np.ndarray], tables: Iterator[np.ndarray] | list[np.ndarray]) -> None:
    """Add the bits and letters of the texts ``numbers`` under each language to ``cost`` and ``sizes``."""
    found = buckets(np.concatenate(codes))
    lengths = np.array([len(c) for c in codes])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    np.add.at(sizes, numbers, lengths - 2)
    rows = cost.reshape(len(sizes), -1)
    for k, table in enumerate(tables):
        each = bits(found, table)
        each[starts] = each[starts + 1] = 0
        np.add.at(rows[:, k], numbers, np.add.reduceat(each, starts, dtype=np.float64))


def known(text: Column, model: Passages, bounds: dict[str, float]) -> Column:
    """Whether a text has a letter and is written in one of the model's languages, by the limits ``bounds``.

    The bits of a short text vary by chance: two standard errors are allowed, each letter's
    spread being about its mean.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast((model, bounds))

    @F.arrow_udf("boolean")
    def inside(texts: pa.Array) -> pa.Array:
        passages, limit = shared.value
        names = list(passages.languages)
        cost, sizes = np.zeros((len(texts), len(names))), np.zeros(len(texts))
        for _, numbers, codes in parts(texts.to_pylist(), [None] * len(texts)):
            add(cost, sizes, numbers, codes, (passages.table(name) for name in names))
        letters = np.maximum(sizes, 1)
        best = cost.argmin(axis=1)
        needed = cost[np.arange(len(texts)), best] / letters
        allowed = np.array([limit.get(name, np.inf) for name in names])[best]
        return pa.array(needed * (1 - 2 / np.sqrt(letters)) <= allowed)

    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & inside(text)
