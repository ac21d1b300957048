"""Character counts per word, for features that describe how a text looks."""

from __future__ import annotations

import numpy as np

from pacekeep.llm.words import Words

#: Bytes counted together; other bytes of ASCII are rare controls, and those above 127 belong to other letters.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "other": bytes(range(128, 256)),
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
}


def _packed(names: list[str]) -> np.ndarray:
    """Four counters of 16 bits in one number, so that one pass counts four classes."""
    table = np.zeros(256, np.uint64)
    for i, name in enumerate(names):
        table[list(CLASSES[name])] = np.uint64(1 << 16 * i)
    return table


_COUNTER = 0xFFFF
_PACKED = [(names, _packed(names)) for names in (list(CLASSES)[:4], list(CLASSES)[4:])]


def character_counts(words: Words) -> dict[str, np.ndarray]:
    """For each class the number of its bytes in every word."""
    counts = {}
    for names, table in _PACKED:
        packed = np.add.reduceat(table[words.data], words.starts) if len(words.starts) else np.zeros(0, np.uint64)
        for i, name in enumerate(names):
            counts[name] = (packed >> np.uint64(16 * i) & np.uint64(_COUNTER)).astype(np.float64)
    for word in np.flatnonzero(words.ends - words.starts > _COUNTER):  # may not fit in the packed counters
        own = np.bincount(words.data[words.starts[word] : words.ends[word]], minlength=256)
        for name, members in CLASSES.items():
            counts[name][word] = own[list(members)].sum()
    return counts
