"""Counts that tell prose from junk, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hashpulse.llm import words as W

SYMBOLS = b"#*$%&|<>"
REPEAT_SPAN = 5

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bytes_in(which: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(which)] = True
    return table


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The counts in ``NAMES`` for each text; a null text counts as empty.

    ``word_chars``: characters in words.  ``n_symbols``: characters of ``SYMBOLS``.
    ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    ``n_repeat_words``: words in windows of ``REPEAT_SPAN`` words that the text has
    twice or more.
    """
    data, offsets = W.text_bytes(texts)
    found = W.split_words(texts)
    n_words = np.diff(found.first)
    in_word = ((data & 0xC0) != 0x80) & ~_bytes_in(W.WHITE_SPACE)[data]

    lines = W.split_words(texts, apart=b"\n")
    has_word = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(lines.first))[has_word]
    keys = lines.hashes()[has_word]
    order = np.lexsort((keys, text_of_line))
    keys, text_of_line = keys[order], text_of_line[order]
    again = (keys[1:] == keys[:-1]) & (text_of_line[1:] == text_of_line[:-1])
    dup_lines = np.bincount(text_of_line[1:][again], minlength=len(texts))

    grams = W.gram_hashes(found.hashes(), REPEAT_SPAN)
    whole = np.flatnonzero(W.whole_runs(found.first, REPEAT_SPAN))
    text_of_gram = np.repeat(np.arange(1, len(texts) + 1, dtype=np.uint64), n_words)[whole]
    repeated = whole[_repeated(W.join_hashes(W.mix(text_of_gram), grams[whole]))]
    edges = np.zeros(int(found.first[-1]) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + REPEAT_SPAN, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return [n_words, W.per_text(in_word, offsets), W.per_text(_bytes_in(SYMBOLS)[data], offsets),
            dup_lines, W.per_text(covered, found.first)]
