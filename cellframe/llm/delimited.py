"""Words of Arrow text columns as everything between given separators, hashed.

Only A-Z are lowered; all other bytes between two separators are part of a word.
"""

from __future__ import annotations

import numpy as np

from cellframe.llm.text_arrays import LOWER, Words, mix, windows_of

BLANKS = b"\t\n\x0b\x0c\r "
_FACTORS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))


def words_between(data: np.ndarray, offsets: np.ndarray, separators: bytes = BLANKS) -> Words:
    """Find and hash the words of a run of texts; equal words have equal hashes on every machine."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(start, first, np.zeros(0, np.uint64))
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    values = ((LOWER[data[start[0] :]].astype(np.uint64) + np.uint64(1)) * inside[start[0] :]) * _FACTORS[place & 4095]
    return Words(start, first, mix(np.add.reduceat(values, start - start[0])))


def distinct_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct windows of ``size`` words, ascending, and where each text begins.

    A text of fewer words has one window, of all its words; one without words has none.
    """
    counts = np.diff(words.first)
    hashes, whole = windows_of(words, size)
    text = np.repeat(np.arange(len(counts)), counts)
    hashes, text = hashes[whole], text[: len(whole)][whole]
    for fewer in range(1, size):
        if len(short := np.flatnonzero(counts == fewer)):
            own = windows_of(words, fewer)[0][words.first[short]]
            hashes = np.concatenate([hashes, mix(own + np.uint64(fewer))])
            text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))
