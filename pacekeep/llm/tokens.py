"""Byte-level BPE token ids, with the ids of frequent words remembered."""

from __future__ import annotations

import base64
import functools
import re
from pathlib import Path

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_REMEMBERED = 400_000
# A space between other white space belongs to a longer run, which must be encoded as a whole.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


class Encoder:
    """Encodes texts with a rank file; ``<|endoftext|>`` in a text is one token, the first after the ranks."""

    def __init__(self, rank_file: str):
        lines = Path(rank_file).read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._end = len(ranks).to_bytes(4, "little")
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if END_OF_TEXT in text:
            return self._end.join(map(self.encode, text.split(END_OF_TEXT)))
        if _INNER_SPACE.search(text):
            return self._ids(text)
        # No token reaches across the left side of any other space.
        first, *rest = text.split(" ")
        parts = list(map(self._known.get, rest))
        if None in parts:
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            for i, part in enumerate(parts):
                if part is None:
                    parts[i] = self._known[rest[i]] = self._known.get(rest[i]) or self._ids(" " + rest[i])
        return self._ids(first) + b"".join(parts)

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()


@functools.cache
def encoder(rank_file: str) -> Encoder:
    """One encoder for each rank file and Python process."""
    return Encoder(rank_file)
