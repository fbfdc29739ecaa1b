"""Language identification by cross-parsing.

A suffix automaton of labelled text accepts every passage of that text, so
walking it along a new text cuts that text into the longest phrases the
language has seen. Text needs few phrases under its own language and many
under another one. With ``c`` phrases over ``n`` letters and ``N`` letters of
labelled text, ``c * log2(N) / n`` estimates the cross-entropy; the language with
the smallest value wins.

Texts are walked in blocks of ``BLOCK`` letters, thousands of blocks side by
side, so a very long text costs no more memory than many short ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import staged

BLOCK = 256
LANES = 1 << 15
UNDETERMINED = "und"

#: Letter classes shared by all languages; letters of the labelled text follow from ``FIRST_LETTER``.
END, SPACE, OTHER, FIRST_LETTER = 0, 1, 2, 3
NEW_PHRASE = 1 << 30


@dataclass(frozen=True)
class LanguageModel:
    """One transition table per language over a common table of letter classes."""

    languages: list[str]
    letters: np.ndarray
    tables: list[np.ndarray]
    sizes: list[int]


def letter_classes(texts: list[str]) -> np.ndarray:
    """The class of every code point: one per letter of ``texts``, one for other letters, one for the rest."""
    seen = sorted({c for t in texts for c in t.lower() if c.isalpha()})
    classes = np.full(0x110000, SPACE, np.uint16)
    classes[[c for c in range(0x110000) if chr(c).isalpha()]] = OTHER
    classes[[ord(c) for c in seen]] = np.arange(FIRST_LETTER, FIRST_LETTER + len(seen))
    return classes


def encode(text: str, letters: np.ndarray) -> np.ndarray:
    """Letter classes of a text in lower case, runs of anything else as one space."""
    codes = letters[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    gap = codes == SPACE
    gap[1:] &= gap[:-1].copy()
    gap[:1] = codes[:1] == SPACE
    return codes[~gap]


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton that accepts every passage of ``codes``, as one flat table.

    An entry holds the offset of the next state's row. Where a passage cannot
    go on, the entry leads to where a new phrase starting with that letter
    goes, marked with ``NEW_PHRASE``. The first row is where every text begins, and
    where letters lead that the language does not have. ``END`` stays where it is.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = twin
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                q = twin
            link[state] = q
        last = state
    fresh = np.full(width, NEW_PHRASE, np.int32)
    for c, target in moves[0].items():
        fresh[c] = NEW_PHRASE | (target + 1) * width
    table = np.tile(fresh, (len(moves) + 1, 1))
    table[:, END] = np.arange(len(moves) + 1) * width
    rows = np.repeat(np.arange(len(moves)) + 1, [len(m) for m in moves])
    table[rows, [c for m in moves for c in m]] = (np.array([t for m in moves for t in m.values()], np.int32) + 1) * width
    return table.ravel()


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """A model of the texts given for each language; languages without a letter are left out."""
    letters = letter_classes([t for texts in samples.values() for t in texts])
    coded = {lang: np.concatenate([encode(t + " ", letters) for t in texts]) for lang, texts in sorted(samples.items()) if texts}
    coded = {lang: codes for lang, codes in coded.items() if (codes > SPACE).any()}
    width = int(letters.max()) + 1
    return LanguageModel(list(coded), letters, [suffix_automaton(c.tolist(), width) for c in coded.values()], [len(c) for c in coded.values()])


def phrase_counts(blocks: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases in each column of ``blocks``, all columns walked side by side."""
    state = np.zeros(blocks.shape[1], np.int32)
    phrases = np.zeros(blocks.shape[1], np.int32)
    for codes in blocks:
        step = table[state + codes]
        phrases += step >> 30
        state = step & (NEW_PHRASE - 1)
    return phrases


def entropies(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Bits per letter of every text under every language, and the letters of each text (0: undetermined)."""
    coded = [encode(t or "", model.letters) for t in texts]
    coded = [c if (c > SPACE).any() else c[:0] for c in coded]
    sizes = np.array([len(c) for c in coded], np.int64)
    lanes = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(coded)), lanes)
    total = np.zeros((len(coded), len(model.languages)))
    padded = np.zeros(int(lanes.sum()) * BLOCK, np.uint16)
    at = np.concatenate([[0], np.cumsum(lanes) * BLOCK]).astype(np.int64)
    for c, start in zip(coded, at):
        padded[start:start + len(c)] = c
    for first in range(0, len(owner), LANES):
        blocks = np.ascontiguousarray(padded[first * BLOCK:(first + LANES) * BLOCK].reshape(-1, BLOCK).T).astype(np.int32)
        for k, table in enumerate(model.tables):
            total[:, k] += np.bincount(owner[first:first + LANES], phrase_counts(blocks, table), len(coded))
    return total * np.log2(np.maximum(model.sizes, 2)) / np.maximum(sizes, 1)[:, None], sizes


def labelled_samples(docs: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 60, letters_per_text: int = 1000, max_languages: int = 400) -> dict[str, list[str]]:
    """Excerpts of a bounded number of different texts per language.

    The texts with the smallest hashes are taken, so copies count once and the
    choice does not depend on the order of rows. Excerpts start anywhere in
    their text. Of more than ``max_languages`` labels, those with most texts are learned.
    """
    known = docs.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("h"), F.col(text).alias("text")).filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy("h")
    chosen = staged(known.select("lang", "h").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= texts_per_language).drop("n"), "language-sample")
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).select("lang")
    chosen = chosen.join(staged(frequent, "languages"), "lang")
    start = F.pmod("h", F.greatest(F.length("text") - letters_per_text, F.lit(1))).cast("int") + 1
    rows = known.join(chosen, ["lang", "h"]).select("lang", "h", F.substring(F.col("text"), start, F.lit(letters_per_text)).alias("part")).dropDuplicates(["lang", "h"])
    samples: dict[str, list[str]] = {}
    for r in sorted(rows.collect()):
        samples.setdefault(r.lang, []).append(r.part)
    return samples


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 60, letters_per_text: int = 1000, max_languages: int = 400) -> LanguageModel:
    """Learn from at most ``texts_per_language`` excerpts of ``letters_per_text`` code points for each label."""
    return train(labelled_samples(docs, text, lang, texts_per_language, letters_per_text, max_languages))


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``bits`` for each text.

    ``score`` (0 to 1) is how much fewer bits the winner needs than the runner-up,
    as a share; it is 1 if only one language is known. ``bits`` is the winner's
    cross-entropy per letter. A null text, a text without letters and an empty
    model give ``und``, score 0 and null bits. Equal languages go to the first by name.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double, bits double>")
    def best(texts: pa.Array) -> pa.Array:
        m = shared.value
        names, scores, bits = [], [], []
        if m.languages:
            found, sizes = entropies(texts.to_pylist(), m)
        else:
            found, sizes = None, [0] * len(texts)
        for k, size in enumerate(sizes):
            if not size:
                names.append(UNDETERMINED), scores.append(0.0), bits.append(None)
                continue
            row = found[k]
            first = int(row.argmin())
            second = np.partition(row, 1)[1] if len(row) > 1 else math.inf
            names.append(m.languages[first])
            scores.append(1.0 if second == math.inf else float(1 - row[first] / second))
            bits.append(float(row[first]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(bits, pa.float64())], ["lang", "score", "bits"])

    return best(text)
