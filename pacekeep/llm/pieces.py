"""SentencePiece ids of whole texts, and texts from ids.

A merge vocabulary encodes a text by joining the best-scored neighbours until none can be joined.  The
same ids come from a search that takes the longest piece at each position, as an automaton over all
pieces reports them.  Two neighbours are compatible if joining their characters afresh gives these two
again; a sequence in which all neighbours are compatible is the one that merging gives.  Where no
compatible piece follows, the search steps back, tries a shorter piece, and marks the position as failed.
So the work grows with the length of the text, also for texts without a space.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
_REMEMBERED = 1_000_000
_LONGEST_REMEMBERED = 64
_SLICE = 256


def encode_pieces(docs: DataFrame, model_file: str, end: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every ``text``, as the SentencePiece library encodes it.

    ``model_file`` is the path of a merge (BPE) model that every machine can read.  With ``end`` the
    end id closes each text.  Null and empty texts are the end id alone; repeated rows and null ids are
    kept as they are; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda rows: _encode(rows, model_file, end), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda rows: _decode(rows, model_file), "doc_id long, ids array<int>, text string"
    )


class MergeEncoder:
    """Encodes texts with one model; see the module's description."""

    def __init__(self, model_file: str):
        self.library = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        if any(model.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces are not supported")
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self._ids = {model.id_to_piece(i): i for i in plain}
        self._codes = {piece: i.to_bytes(4, "little") for piece, i in self._ids.items()}
        self._scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        spare = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if model.unk_id() in spare:
            raise ValueError("models without pieces for single bytes are not supported")
        self._bytes = [i.to_bytes(4, "little") for i in spare]
        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[str, str] = {}  # the longest piece that a longer one begins with
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, (len(piece) - 1, piece))
                starts = (piece[:size] for size in range(len(piece) - 1, 0, -1))
                self._shorter[piece] = next(start for start in starts if len(start) == 1 or start in self._ids)
        self._automaton.make_automaton()
        self._parts = _independent_parts(self._ids)
        self._known: dict[str, bytes] = {}
        self._after: dict[str, dict[str, str]] = {}  # by the piece before: see _longest_after

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        parts = self._parts.findall(self.library.normalize(text))
        found = list(map(self._known.get, parts))
        if None in found:
            if len(self._known) > _REMEMBERED:
                self._known.clear()
                self._after.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    part = parts[i]
                    found[i] = ids = self._known.get(part) or self._encode_part(part)
                    if len(part) <= _LONGEST_REMEMBERED:
                        self._known[part] = ids
        return b"".join(found)

    def _encode_part(self, text: str) -> bytes:
        pieces = self.split(text)
        codes = [self._codes.get(piece) or b"".join(self._bytes[byte] for byte in piece.encode()) for piece in pieces]
        return b"".join(codes)

    def split(self, text: str) -> list[str]:
        """The pieces, or single unknown characters, that merging makes of ``text``."""
        options: list[str | None] = list(text)  # piece to try next at each position
        for last, (back, piece) in self._automaton.iter(text):
            options[last - back] = piece
        size, shorter = len(text), self._shorter.get
        failed = bytearray(size + 1)
        pieces, before, at = [], "", 0
        while at < size:
            piece = options[at]
            after = self._after.get(before) or self._after.setdefault(before, {})
            while piece:
                fitting = after.get(piece)
                piece = self._longest_after(before, piece) if fitting is None else fitting
                if piece and not failed[at + len(piece)]:
                    break
                piece = shorter(piece)
            else:
                failed[at] = 1
                last = pieces.pop()
                at -= len(last)
                options[at] = shorter(last)
                before = pieces[-1] if pieces else ""
                continue
            at += len(piece)
            before = piece
            pieces.append(piece)
        return pieces

    def _longest_after(self, before: str, piece: str) -> str:
        """The longest piece that ``piece`` begins with and that can follow ``before``; empty if none can."""
        after = self._after[before]
        if piece not in after:
            shorter = self._shorter.get(piece)
            fits = self._stay_apart(before, piece)
            after[piece] = piece if fits else self._longest_after(before, shorter) if shorter else ""
        return after[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both texts together gives exactly these two."""
        score, none, border = self._scores.get, -math.inf, len(left)
        parts = [*left, *right]
        ends = list(range(1, len(parts) + 1))
        joins = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) != none:
            i = joins.index(best)
            if ends[i] == border:
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ends[i], joins[i]
            if i:
                joins[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joins):
                joins[i] = score(parts[i] + parts[i + 1], none)
        return len(parts) == (2 if left else 1)


def _independent_parts(pieces: Iterable[str]) -> re.Pattern:
    """A pattern for parts of a text that merging never joins, each with the spaces before it.

    Letters of two alphabets, or a letter and a full stop, never merge if no piece holds both, also not
    by way of other characters.
    """
    group: dict[str, set[str]] = {}
    for piece in pieces:
        characters = set(piece.lstrip(SPACE))
        if SPACE in characters:  # a piece reaches from a word into the next one
            return re.compile("(?s).+")
        if len(piece.lstrip(SPACE)) > 1:
            joined = characters.union(*(group.get(c, ()) for c in characters))
            group.update(dict.fromkeys(joined, joined))
    groups = {id(characters): characters for characters in group.values()}.values()
    runs = [f"[{re.escape(''.join(sorted(characters)))}]+" for characters in sorted(groups, key=len, reverse=True)]
    return re.compile(f"(?s){SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+")


@functools.cache
def merge_encoder(model_file: str) -> MergeEncoder:
    """One encoder for each model and Python process."""
    return MergeEncoder(model_file)


def _encode(batches: Iterator[pa.RecordBatch], model_file: str, end: bool) -> Iterator[pa.RecordBatch]:
    encoder = merge_encoder(model_file)
    last = np.array([encoder.library.eos_id()] if end else [], "<i4").tobytes()
    for part in _slices(batches):
        ids = [(encoder.encode(text) if text else b"") + last for text in part.column("text").to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    decode = merge_encoder(model_file).library.decode
    for part in _slices(batches):
        texts = pa.array([decode(ids) if ids else "" for ids in part.column("ids").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts], ["doc_id", "ids", "text"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that long texts do not pile up."""
    for batch in batches:
        for begin in range(0, batch.num_rows, _SLICE):
            yield batch.slice(begin, _SLICE)
