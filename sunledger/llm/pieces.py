"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

A BPE encoding is the only sequence of pieces in which every two neighbours stay
as they are when their joint text is merged again from single characters. The
encoder therefore never simulates merging over a whole text: an Aho-Corasick
automaton gives the longest piece at each position, a neighbour check accepts
or rejects it, and on rejection the next shorter piece is tried. Positions from
which no valid encoding exists are remembered in a bit field, so the work stays
linear in the text.

No piece has a space after another character or contains a line feed, so texts
are cut there, and also behind words where no piece joins a letter to a later
non-letter. Repeated stretches are encoded once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
_STRETCH = f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+"
_WORD = f"{SPACE}*[^\\W\\d_]++(?=[^{SPACE}\n])|"
_JOINED = re.compile(f"[^\\W\\d_](?![^\\W\\d_])[^{SPACE}]")
_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 64


class PieceCoder:
    """Encodes and decodes texts with a SentencePiece BPE model given as bytes."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        self.pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
        self.bytes, self.ids, self.scores, self.special = {}, {}, {}, set()
        for i, piece in enumerate(self.pieces):
            if vocabulary.is_byte(i):
                self.bytes[i] = int(piece[3:5], 16)
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.special.add(i)
            else:
                self.ids[piece] = i
                self.scores[piece] = vocabulary.get_score(i)
        self.unknown = vocabulary.unk_id()
        self.stretches = re.compile(_STRETCH if any(map(_JOINED.search, self.ids)) else _WORD + _STRETCH)
        self.texts = {i: piece.replace(SPACE, " ") for piece, i in self.ids.items()}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.remembered: dict[str, tuple[str, int, str]] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored neighbouring parts, leftmost first, until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(self.scores[joined], -i) for i in range(len(parts) - 1)
                      if (joined := parts[i] + parts[i + 1]) in self.scores]
            if not scored:
                break
            i = -max(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their joint text is merged again."""
        try:
            return self.neighbours[left, right]
        except KeyError:
            if len(self.neighbours) >= _REMEMBERED:
                self.neighbours.clear()
            known = self.merge(left + right) == ([left, right] if left else [right])
            self.neighbours[left, right] = known
            return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are already written as the space symbol."""
        found, end = [], 0
        for last, length in self.automaton.iter_long(text):  # the longest pieces one after another are mostly right
            start = last + 1 - length
            if start != end or not self.compatible(found[-1] if found else "", text[start:last + 1]):
                break
            end = last + 1
            found.append(text[start:end])
        if end == len(text):
            return found
        n = len(text)
        lengths: list[list[int]] = [[1] for _ in range(n)]  # of the pieces at each start, rising
        for end, length in self.automaton.iter(text):
            if length > 1:
                lengths[end - length + 1].append(length)
        open_ends = (1 << (n + 1)) - 1 if n <= _LONGEST_REMEMBERED else bytearray(b"\1") * (n + 1)
        small = isinstance(open_ends, int)
        found = []
        choice: list[int] = []
        pos, pick = 0, len(lengths[0]) - 1
        while pos < n:
            left = found[-1] if found else ""
            while pick >= 0:
                end = pos + lengths[pos][pick]
                usable = open_ends >> end & 1 if small else open_ends[end]
                if usable and self.compatible(left, text[pos:end]):
                    break
                pick -= 1
            if pick >= 0:
                found.append(text[pos:end])
                choice.append(pick)
                pos = end
                pick = len(lengths[pos]) - 1 if pos < n else 0
            else:
                if not found:
                    return self.merge(text)
                if small:
                    open_ends &= ~(1 << pos)
                else:
                    open_ends[pos] = 0
                pos -= len(found.pop())
                pick = choice.pop()
        return found

    def encode_stretch(self, stretch: str) -> list[int]:
        out: list[int] = []
        for piece in self.split(stretch):
            if (i := self.ids.get(piece)) is not None:
                out.append(i)
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in piece.encode())
            else:
                out.append(self.unknown)
        return out

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text, without begin and end ids; a null or empty text has none."""
        if not text:
            return []
        return [i for s in self.stretches.findall(SPACE + text.replace(" ", SPACE)) for i in self.encode_stretch(s)]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; the space that encoding puts in front is taken off again."""
        return self._text(ids).removeprefix(" ")

    def _text(self, ids: list[int]) -> str:
        try:
            return "".join([self.texts[i] for i in ids])
        except KeyError:  # bytes, which may form a character only together
            pass
        parts = [bytes([self.bytes[i]]) if i in self.bytes
                 else b"" if i in self.special else self.pieces[i].replace(SPACE, " ").encode() for i in ids]
        return b"".join(parts).decode("utf-8", "replace")

    def coded(self, text: str | None) -> tuple[str, int, str]:
        """(ids joined by commas, number of ids, decoded text); repeated stretches are coded once."""
        if not text:
            return "", 0, ""
        known, found = self.remembered, []
        for stretch in self.stretches.findall(SPACE + text.replace(" ", SPACE)):
            entry = known.get(stretch)
            if entry is None:
                ids = self.encode_stretch(stretch)
                entry = ",".join(map(str, ids)), len(ids), self._text(ids)
                if len(stretch) <= _LONGEST_REMEMBERED:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known[stretch] = entry
            found.append(entry)
        ids, counts, texts = zip(*found)
        return ",".join(ids), sum(counts), "".join(texts).removeprefix(" ")


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    """One coder for each Python process, which keeps what it has coded from task to task."""
    return PieceCoder(model)


def read_model(path: str) -> bytes:
    """A tokenizer file (under a megabyte), to be sent to the tasks with the code that uses it."""
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes, with_ids: bool = False) -> DataFrame:
    """Encode and decode every text of `docs` (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256 (of the ids joined by
    commas and of the decoded text), and with `with_ids` also the ids and the
    decoded text. One row per input row, repeated rows included; a null text counts
    as empty and has no ids. Other columns of `docs` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                coded = [coder.coded(t.as_py()) for t in rows.column(1)]
                columns = [rows.column(0), pa.array([n for _, n, _ in coded], pa.int64()),
                           pa.array([hashlib.sha256(ids.encode()).hexdigest() for ids, _, _ in coded]),
                           pa.array([hashlib.sha256(text.encode()).hexdigest() for _, _, text in coded])]
                if with_ids:
                    columns += [pa.array([[int(i) for i in ids.split(",") if i] for ids, _, _ in coded],
                                         pa.list_(pa.int32())), pa.array([text for _, _, text in coded])]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    if with_ids:
        schema += ", ids array<int>, decoded string"
        names += ["ids", "decoded"]
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(run, schema)
