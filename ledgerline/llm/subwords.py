"""Encoding with sentence-piece vocabularies of merge type, and its decoder.

The encoding of a text is what the merges leave when they act in order of score. It
is found here without merging the text: pieces are taken from left to right, the
longest first (by an Aho-Corasick automaton), and a piece may follow another only if merging the two
together gives back just these two. Where no piece fits, the place is marked in a
bit field and the piece before it is replaced by a shorter one. A sequence in which all
neighbours fit is the encoding, so no place is tried twice.

No piece but runs of spaces holds a space after its first letter, and these runs merge last.
So words are encoded one by one, each with the space before it, and remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_file

from ledgerline.llm.bpe import Remembered

SPACE = "▁"
UNKNOWN = " ⁇ "
NEVER = -float("inf")
#: Longer words are encoded anew each time, so that what is remembered stays small.
LONGEST_REMEMBERED = 40
NORMAL, UNKNOWN_PIECE, CONTROL, BYTE = 1, 2, 3, 6
#: Bytes that form no letter become U+FFFD, each on its own.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class Vocabulary:
    """Pieces of a model file, given as its bytes.

    Files whose normalisation changes texts, or that hold user-defined or unused pieces, are refused.
    """

    def __init__(self, data: bytes):
        spec = model_file.ModelProto.FromString(data)
        kinds = {p.type for p in spec.pieces}
        normal = [(p.piece, i, p.score) for i, p in enumerate(spec.pieces) if p.type == NORMAL]
        scores = [s for p, _, s in normal if p.strip(SPACE)]
        runs = [s for p, _, s in normal if len(p) > 1 and not p.strip(SPACE)]
        plain = spec.normalizer_spec
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not kinds <= {NORMAL, UNKNOWN_PIECE, CONTROL, BYTE} or plain.precompiled_charsmap
                or plain.remove_extra_whitespaces or not plain.add_dummy_prefix or not plain.escape_whitespaces):
            raise ValueError("only merge-type models without normalisation, user-defined or unused pieces are supported")
        if any(SPACE in p[1:] and p.strip(SPACE) for p, _, _ in normal) or len(set(scores)) < len(scores) or len(set(runs)) > 1 or max(runs, default=NEVER) >= min(scores, default=0):
            raise ValueError("pieces must have scores of their own, runs of spaces a common lower one, and only these runs may hold inner spaces")
        self.ids = {p: i for p, i, _ in normal}
        self.score = {p: s for p, _, s in normal}
        self.begin, self.end, self.unknown = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id, spec.trainer_spec.unk_id
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.control = np.array([p.type == CONTROL for p in spec.pieces])
        self.begins = np.array([p.type == NORMAL and p.piece.startswith(SPACE) for p in spec.pieces])
        known = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), UNKNOWN_PIECE: lambda p: UNKNOWN.encode(), CONTROL: lambda p: b"", BYTE: lambda p: bytes([int(p[3:5], 16)])}
        self.text = [known[p.type](p.piece) for p in spec.pieces]
        self.longest = max(map(len, self.ids), default=1)
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            self.finder.add_word(piece)
        self.finder.make_automaton()


class Encoder:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = Remembered(self._word)
        self.fits = lru_cache(maxsize=1 << 17)(self._fits)
        self.begin, self.end = (np.uint32(i).tobytes() if i >= 0 else b"" for i in (vocabulary.begin, vocabulary.end))

    def merge(self, text: str) -> list[str]:
        """What all merges leave of a text: the highest score first, from left to right."""
        parts = list(text)
        score = self.vocabulary.score.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NEVER:
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], NEVER)
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], NEVER)
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (empty at the start of a text)."""
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def _longest(self, text: str, at: int) -> str:
        """The longest piece at a place; a letter that is no piece stands for itself."""
        ahead = text[at:at + self.vocabulary.longest]
        end, size = next(self.vocabulary.finder.iter_long(ahead), (0, 1))
        return ahead[:size] if end == size - 1 else ahead[0]

    def _shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` begins with, other than itself; empty for a single letter."""
        for size in range(len(piece) - 1, 1, -1):
            if piece[:size] in self.vocabulary.ids:
                return piece[:size]
        return piece[0] if len(piece) > 1 else ""

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without runs of spaces."""
        found: list[str] = []
        failed = bytearray(len(text) // 8 + 1)
        at, piece = 0, self._longest(text, 0) if text else ""
        while at < len(text):
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and self.fits(found[-1] if found else "", piece):
                    break
                piece = self._shorter(piece)
            if piece:
                found.append(piece)
                at += len(piece)
                piece = self._longest(text, at) if at < len(text) else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found

    def _packed(self, pieces: Iterable[str]) -> bytes:
        """The ids of pieces; letters that are none become bytes, or one unknown id a run if the model has no bytes."""
        v = self.vocabulary
        ids: list[int] = []
        for piece in pieces:
            known = v.ids.get(piece)
            if known is not None:
                ids.append(known)
            elif v.bytes:
                ids.extend(v.bytes[b] for b in piece.encode("utf-8", "replace"))
            elif not ids or ids[-1] != v.unknown:
                ids.append(v.unknown)
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word with the space before it."""
        return self._packed(self.pieces(SPACE + word))

    def _spaces(self, count: int) -> bytes:
        """The ids of a run of spaces. As all runs have one score, the leftmost merge comes first."""
        parts: list[str] = []
        for _ in range(count):
            parts.append(SPACE)
            while len(parts) > 1 and parts[-2] + parts[-1] in self.vocabulary.ids:
                parts[-2:] = [parts[-2] + parts[-1]]
        return self._packed(parts)

    def _spaced(self, text: str) -> list[bytes]:
        """The ids of a text that holds several spaces in a row, or ends with one."""
        parts = []
        for run, word in re.findall(f"({SPACE}+)([^{SPACE}]*)", SPACE + text):
            pieces = self.pieces(SPACE + word) if word else [SPACE]
            spaces = len(run) - (pieces[0] != SPACE)
            parts.append(self._spaces(spaces))
            parts.append(self._packed(pieces[pieces[0] == SPACE:]))
        return parts

    def encode(self, text: str | None) -> bytes:
        """The ids of a text between those of its beginning and end; a null text is empty."""
        words = (text or "").replace(SPACE, " ").split(" ")
        if text and "" in words:
            parts = self._spaced(" ".join(words).replace(" ", SPACE))
        else:
            parts = [self.words[w] if len(w) <= LONGEST_REMEMBERED else self._word(w) for w in words] if text else []
        return b"".join([self.begin, *parts, self.end])


def decode(ids: bytes, vocabulary: Vocabulary) -> str:
    """The text of packed ids. The space that encoding puts before a text is taken away again."""
    numbers = np.frombuffer(ids, "<u4")
    control = vocabulary.control[numbers]
    plain = numbers[~control]
    if not len(plain):
        return ""
    breaks = np.flatnonzero(control[1:-1]) + 1
    runs = np.split(numbers, breaks) if len(breaks) else [plain]
    text = "".join(b"".join(map(vocabulary.text.__getitem__, run.tolist())).decode("utf-8", "each-byte") for run in runs)
    return text[1:] if vocabulary.begins[plain[0]] else text


@lru_cache(maxsize=2)
def encoder(data: bytes) -> Encoder:
    """One encoder per worker process and model file."""
    return Encoder(Vocabulary(data))
