"""Byte-pair encoding as a streaming transducer, and its decoder.

Merges act in order of rank, so a token at some place can depend on bytes to its
right. How far is fixed by the merge list: ``lookahead`` follows the chains of
merges by which a difference can travel to the left. A token is final once that many
bytes after it are known. Long runs are therefore encoded in windows, emitting
final tokens and going on from there, in constant memory; short runs, nearly
all text, are looked up among those seen before.
"""

from __future__ import annotations

import codecs
import json
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex

#: How byte-level vocabularies split text, before any merge.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A single space between words always begins a new run.
GAP = regex.compile(r"(?<=\S) (?=\S)")
NEVER = 1 << 40
WINDOW = 512
REMEMBERED = 200_000
LONGEST_REMEMBERED = 64
AT_ONCE = 1 << 16


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file, given as its JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.bytes: dict[int, bytes] = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: t.encode() for t, i in self.specials.items()}
        self.single = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault(ids[left] << 32 | ids[right], len(self.merged))
            self.merged.append(ids[left + right])
        self.lookahead = lookahead(self)


def lookahead(vocabulary: Vocabulary) -> int:
    """How many bytes after a token settle it.

    Take two texts with a common start. Each merge can move the place from which
    their tokens differ by at most its left part, and only if its right part
    begins at that place in one of the texts. After such a move the token there begins with the
    merge's left part or its result, so the next move needs a later merge whose
    right part begins with one of them. The longest such chain is the bound.
    """
    reach: dict[int, int] = {}
    start: dict[int, int] = {}
    longest = 0
    for pair, rank in vocabulary.ranks.items():
        left, right, result = pair >> 32, pair & 0xFFFFFFFF, vocabulary.merged[rank]
        before, token = 0, right
        while token is not None:
            before = max(before, reach.get(token, 0))
            token = start.get(token)
        total = before + len(vocabulary.bytes[left])
        reach[left] = max(reach.get(left, 0), total)
        reach[result] = max(reach.get(result, 0), total)
        start.setdefault(result, left)
        longest = max(longest, total)
    return longest


def merge(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply the merges to a list of tokens, the lowest rank first, from left to right."""
    find, merged = vocabulary.ranks.get, vocabulary.merged
    ranks = [find(a << 32 | b, NEVER) for a, b in zip(tokens, tokens[1:])]
    while ranks:
        rank = min(ranks)
        if rank == NEVER:
            break
        k = ranks.index(rank)
        tokens[k:k + 2] = [merged[rank]]
        del ranks[k]
        if k < len(ranks):
            ranks[k] = find(tokens[k] << 32 | tokens[k + 1], NEVER)
        if k:
            ranks[k - 1] = find(tokens[k - 1] << 32 | tokens[k], NEVER)
    return tokens


def encode_run(run: bytes, vocabulary: Vocabulary, window: int = WINDOW) -> Iterator[int]:
    """Tokens of one run of bytes, each emitted once the bytes after it settle it."""
    at, known = 0, window + vocabulary.lookahead
    while at < len(run):
        tokens = merge([vocabulary.single[b] for b in run[at:at + known]], vocabulary)
        if at + known >= len(run):
            yield from tokens
            return
        final = at + window
        for token in tokens:
            if at + len(vocabulary.bytes[token]) > final:
                break
            at += len(vocabulary.bytes[token])
            yield token


class Remembered(dict):
    """Results by text, at most about twice ``REMEMBERED``: when the newer half is full, the older one goes.

    Texts over ``LONGEST_REMEMBERED`` are computed each time, so that the memory is bounded in bytes, too.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, part: str) -> bytes:
        found = self.older.get(part)
        if found is None:
            found = self.compute(part)
        if len(part) > LONGEST_REMEMBERED:
            return found
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[part] = found
        return found


class Encoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.runs = Remembered(self._run)
        self.words = Remembered(self._word)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.specials)) + ")") if vocabulary.specials else None

    def _run(self, run: str) -> bytes:
        data = run.encode("utf-8", "replace")
        if len(data) > WINDOW:
            return np.fromiter(encode_run(data, self.vocabulary), "<u4").tobytes()
        single = self.vocabulary.single
        return struct.pack(f"<{len(tokens)}I", *tokens) if (tokens := merge([single[b] for b in data], self.vocabulary)) else b""

    def _word(self, word: str) -> bytes:
        """A word with the space before it. White space at its ends belongs to a longer run, so it can't stand alone."""
        if word.isalpha() and len(word) < WINDOW:
            return self._run(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError(word)
        return b"".join([self.runs[r] if len(r) < WINDOW else self._run(r) for r in SPLIT.findall(" " + word)])

    def _plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or not first[-1].isspace():
            try:
                return b"".join([*(self.runs[r] if len(r) < WINDOW else self._run(r) for r in SPLIT.findall(first)), *map(self.words.__getitem__, rest)])
            except ValueError:
                pass
        return b"".join([self.runs[m[0]] if m.end() - m.start() < WINDOW else self._run(m[0]) for m in SPLIT.finditer(text)])

    def _parts(self, text: str) -> Iterator[bytes]:
        """Tokens of a text without special tokens, cut where a run begins."""
        at = 0
        while len(text) - at > 2 * AT_ONCE:
            if gap := GAP.search(text, at + AT_ONCE, at + 2 * AT_ONCE):
                yield self._plain(text[at:gap.start()])
                at = gap.start()
                continue
            stop = at + AT_ONCE
            for run in SPLIT.finditer(text, at):
                if len(run[0]) < WINDOW:
                    yield self.runs[run[0]]
                else:
                    tokens = encode_run(run[0].encode("utf-8", "replace"), self.vocabulary)
                    while (some := np.fromiter(islice(tokens, AT_ONCE), "<u4")).size:
                        yield some.tobytes()
                at = run.end()
                if at >= stop:
                    break
        yield self._plain(text[at:])

    def stream(self, text: str | None) -> Iterator[bytes]:
        """Tokens of a text in parts of bounded size; a null text has none. Special tokens written out in the text count as such."""
        if not text:
            return
        if self.special is None or not any(s in text for s in self.vocabulary.specials):
            yield from self._parts(text)
            return
        for part in self.special.split(text):
            if part in self.vocabulary.specials:
                yield np.uint32(self.vocabulary.specials[part]).tobytes()
            elif part:
                yield from self._parts(part)

    def encode(self, text: str | None) -> bytes:
        """All tokens of a text at once."""
        return b"".join(self.stream(text))


def decode(tokens: Iterable[int], vocabulary: Vocabulary) -> Iterator[str]:
    """Text of a stream of tokens, as soon as its characters are complete; broken ones become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for token in tokens:
        if text := state.decode(vocabulary.bytes[token]):
            yield text
    if text := state.decode(b"", final=True):
        yield text


def decode_stream(parts: Iterable[bytes], vocabulary: Vocabulary) -> Iterator[str]:
    """Like :func:`decode` for parts of packed ids, a part at a time."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield state.decode(b"".join(map(vocabulary.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())))
    yield state.decode(b"", final=True)


def decode_packed(ids: bytes, vocabulary: Vocabulary) -> Iterator[str]:
    """Like :func:`decode` for packed ids, many tokens at a time."""
    return decode_stream((ids[k:k + 4 * AT_ONCE] for k in range(0, len(ids), 4 * AT_ONCE)), vocabulary)


@lru_cache(maxsize=2)
def encoder(text: str) -> Encoder:
    """One encoder per worker process and tokenizer file, so that what it remembers serves all its tasks."""
    return Encoder(Vocabulary(text))
