"""Encoding text with a merge-type SentencePiece model, and decoding it again.

The result is the one that merging the best-scored pair of neighbours again and again would give,
found without a queue of merges. A sequence of pieces is that result exactly when every two
neighbours are compatible, that is, when merging their joint text from single characters gives the
same two pieces back. So a word is read from left to right, taking the longest piece that matches
(an Aho-Corasick automaton finds it) and is compatible with the one before. If no piece is, the
position is marked as failed in a bitfield, and the piece before it is replaced by a shorter one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import loaded, portions, share

SPACE = "▁"


class PieceCodec:
    """Encoder and decoder for one model file (merge type, identity normalisation, byte fallback)."""

    def __init__(self, model_file: str):
        self.model_file = model_file
        self._load()

    def __getstate__(self) -> str:
        return self.model_file

    def __setstate__(self, model_file: str) -> None:
        self.__init__(model_file)

    def _load(self) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=self.model_file)
        if model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
            raise ValueError("only models that keep the text as it is are supported")
        size = model.vocab_size()
        self.bos, self.eos = model.bos_id(), model.eos_id()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        byte_ids = set(self.bytes.values())
        self.ids = {model.id_to_piece(i): i for i in range(size) if i not in special and i not in byte_ids}
        self.piece = {i: p for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("pieces that go on after a space or line end are not supported")
        self.lengths = [len(self.piece.get(i, "")) for i in range(size)]
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.known = {p for p in self.ids if len(p) == 1}
        self.segment = _segments(self.ids)
        self.trie = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.trie.add_word(piece, i)
        self.trie.make_automaton()
        surface = {i: p.replace(SPACE, " ").encode() for i, p in self.piece.items()}
        surface |= {i: bytes([b]) for b, i in self.bytes.items()}
        surface |= {i: b"" if model.is_control(i) else " ⁇ ".encode() for i in special}
        self.surface = [surface[i] for i in range(size)]
        self.controls = {i for i in special if model.is_control(i)}
        self.byte_ids = byte_ids
        self.words = _Cache(self._word, 200_000)
        self.fitting = _Cache(self._fitting, 100_000)
        self.shorter = _Cache(self._shorter, size)
        self.edges = _Cache(self._edges, size)

    def forget(self) -> None:
        """Empty the caches, so that an idle process holds little memory."""
        for cache in (self.words, self.fitting, self.shorter, self.edges):
            cache.clear()

    # encoding

    def encode(self, text: str | None) -> bytes:
        """All ids with begin and end, packed as little-endian unsigned 32-bit integers; null is empty."""
        body = (SPACE + text.replace(" ", SPACE)) if text else ""
        parts = map(self.words.__getitem__, self.segment.findall(body))
        return _packed([self.bos]) + b"".join(parts) + _packed([self.eos])

    def _word(self, word: str) -> bytes:
        if self.known.issuperset(word):
            return _packed(self._pieces(word))
        ids: list[int] = []
        run = ""
        for char in word:
            if char in self.known:
                run += char
                continue
            ids += self._pieces(run) + [self.bytes[b] for b in char.encode()]
            run = ""
        return _packed(ids + self._pieces(run))

    def _pieces(self, word: str) -> list[int]:
        found = [i for _, i in self.trie.iter_long(word)]
        fitting = self.fitting
        fits = [fitting[pair] for pair in zip([-1, *found], found)]
        if fits == found:
            return found
        lengths, longest, size = self.lengths, self.trie.iter_long, len(word)
        ids: list[int] = []
        at = failed = 0
        last = -1
        for piece, candidate in zip(fits, found):
            if piece != candidate:
                break
            ids.append(piece)
            at += lengths[piece]
            last = piece
        while True:
            piece = fitting[last, candidate] if candidate >= 0 else -1
            while piece >= 0 and failed >> at + lengths[piece] & 1:
                candidate = self.shorter[piece]
                piece = fitting[last, candidate] if candidate >= 0 else -1
            if piece >= 0:
                ids.append(piece)
                at += lengths[piece]
                if at == size:
                    return ids
                last = piece
                for _, candidate in longest(word[at:at + 64]):
                    break
            else:
                failed |= 1 << at
                at -= lengths[last]
                candidate = self.shorter[ids.pop()]
                last = ids[-1] if ids else -1

    def _fitting(self, pair: tuple[int, int]) -> int:
        """The second piece if it is compatible with the first (-1: none), or else the longest shorter one that is."""
        last, piece = pair
        while piece >= 0 and not self._compatible(last, piece):
            piece = self.shorter[piece]
        return piece

    def _shorter(self, i: int) -> int:
        piece = self.piece[i]
        return next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), -1)

    def _compatible(self, last: int, piece: int) -> bool:
        """Whether merging the joint text of two pieces gives them back: no merge across their border comes first."""
        if last < 0:
            return bool(self.edges[piece])
        before, after = self.edges[last], self.edges[piece]
        if not before or not after:
            return False
        i = j = 0
        while True:
            (left, _, end), (right, start, _) = before[i], after[j]
            across = self.scores.get(end + start, _NEVER)
            if across > left and across >= right:
                return False
            if left == right == _NEVER:
                return True
            if left >= right:
                i += 1
            else:
                j += 1

    def _edges(self, i: int) -> list[tuple[float, str, str]]:
        """How a piece comes about from its characters: before each merge its score and the first and last part.

        Merges by definition take the best pair, the first of equal ones. Empty if they don't end in the piece.
        """
        parts = list(self.piece[i])
        found = []
        while True:
            joint = [self.scores.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = max(joint, default=_NEVER)
            found.append((best, parts[0], parts[-1]))
            if best == _NEVER:
                return found if len(parts) == 1 else []
            k = joint.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    # decoding

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: bytes are joined to characters, those that form none become U+FFFD."""
        ids = array("I")
        ids.frombytes(packed)
        first = next((k for k, i in enumerate(ids) if i not in self.controls), len(ids))
        body = b"".join(map(self.surface.__getitem__, ids[first:]))
        if first < len(ids) and self.piece.get(ids[first], "").startswith(SPACE):
            body = body[1:]
        try:
            return body.decode()
        except UnicodeDecodeError:
            return self._repaired(ids[first:])

    def _repaired(self, ids: array) -> str:
        out, pending = [], b""
        for k, i in enumerate([*ids, self.bos]):
            if i in self.byte_ids:
                pending += self.surface[i]
                continue
            while pending:
                size = next((n for n in (1, 2, 3, 4) if _is_character(pending[:n])), 0)
                out.append(pending[:size].decode() if size else "�")
                pending = pending[size or 1:]
            piece = self.surface[i].decode()
            out.append(piece[1:] if k == 0 and self.piece.get(i, "").startswith(SPACE) else piece)
        return "".join(out)


_NEVER = float("-inf")


def _segments(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts text where no piece goes across: before spaces, and between letters and signs.

    Letters that some piece joins to signs count as signs, so the cuts are right for any pieces.
    """
    bodies = [piece.lstrip(SPACE) for piece in pieces]
    signs = {c for body in bodies for c in body if not c.isalpha()}
    while joined := {c for body in bodies if not signs.isdisjoint(body) for c in body} - signs:
        signs |= joined
    listed = re.escape("".join(sorted(signs)))
    runs = f"{SPACE}*[{listed}]+|" if signs else ""
    return re.compile(f"{SPACE}*[^{SPACE}\n{listed}]+|{runs}{SPACE}+|\n")


class _Cache(dict):
    """Remembers a function's results: the last ``size`` new ones, and those used since as many more were new.

    Texts of over 64 characters, such as lines without spaces, are not remembered, so its memory is bounded.
    """

    def __init__(self, function, size: int):
        super().__init__()
        self.function, self.size = function, size
        self.older: dict = {}

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > 64:
            return self.function(key)
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.size:
            self.older = dict(self)
            super().clear()
        self[key] = value
        return value

    def clear(self) -> None:
        super().clear()
        self.older = {}


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _is_character(raw: bytes) -> bool:
    try:
        return len(raw.decode()) == 1
    except UnicodeDecodeError:
        return False


def encode(spark: SparkSession, model_file: str, text: Column | str) -> Column:
    """Each whole text's ids with begin and end, packed little-endian in 32 bits; null counts as empty.

    ``model_file`` must be readable under that path on every executor.
    """
    return _column(spark, model_file, text, "binary", PieceCodec.encode)


def decode(spark: SparkSession, model_file: str, ids: Column | str) -> Column:
    """The text of each row's packed ids; control ids leave no text."""
    return _column(spark, model_file, ids, "string", PieceCodec.decode)


def encode_and_decode(spark: SparkSession, model_file: str, text: Column | str) -> Column:
    """Each text's packed ids (``ids``) and the text that they give back (``decoded``), in one step."""
    def both(codec: PieceCodec, text: str | None) -> dict[str, bytes | str]:
        ids = codec.encode(text)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return _column(spark, model_file, text, "struct<ids: binary, decoded: string>", both)


_ARROW = {"binary": pa.binary(), "string": pa.string(),
          "struct<ids: binary, decoded: string>": pa.struct([("ids", pa.binary()), ("decoded", pa.string())])}


def _column(spark: SparkSession, model_file: str, column: Column | str, kind: str, method: Callable) -> Column:
    shared = share(spark, PieceCodec(model_file))
    arrow_kind = _ARROW[kind]

    @F.arrow_udf(kind)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in portions(batches):
            yield pa.array([method(loaded(shared), x.as_py()) for x in batch], arrow_kind)
        loaded(shared).forget()

    return apply(column)
