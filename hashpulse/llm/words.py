"""Words of many texts at once: where they lie, and 64-bit hashes of word runs.

Python tasks that compare texts by their words work on whole Arrow batches.
:func:`split_words` finds the words of every text of a batch with a few numpy
passes over the bytes; :func:`gram_hashes` hashes every run of ``k``
consecutive words.  Equal word sequences get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Byte values that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

#: Texts are taken in slices of about this many bytes, so that working arrays stay small.
SLICE_BYTES = 4 << 20

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S = np.uint64(32)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> _S)
    x *= _B
    x ^= x >> _S
    x *= _B
    x ^= x >> _S
    return x


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of two runs, one after the other, from their hashes."""
    x = a * _A
    x ^= x >> _S
    x += b
    x *= _B
    x ^= x >> _S
    return x


@dataclass
class Words:
    """The words of some texts: byte positions in ``data``, and each text's first word in ``first``."""

    data: np.ndarray  #: the texts' bytes, with eight more behind them
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  #: one more entry than there are texts

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        size = self.ends - self.starts
        eights = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.data, strides=(1,))
        out = mix(size.astype(np.uint64) * _A + (eights[self.starts] & _LOW_BYTES[np.minimum(size, 8)]))
        long = np.flatnonzero(size > 8)
        if len(long):
            blocks = (size[long] - 1) // 8
            ends = np.cumsum(blocks)
            nth = np.arange(1, ends[-1] + 1) - np.repeat(ends - blocks, blocks)
            left = np.minimum(np.repeat(size[long], blocks) - 8 * nth, 8)
            parts = eights[np.repeat(self.starts[long], blocks) + 8 * nth] & _LOW_BYTES[left]
            sums = np.cumsum(mix(parts + nth.astype(np.uint64) * _A))[ends - 1]
            sums[1:] -= sums[:-1].copy()
            out[long] = join_hashes(out[long], sums)
        return out


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each; a longer text is alone."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts in a row, and where each begins (one more entry than texts); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, apart: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """The words of each text: longest runs without a byte of ``apart``; ``lower`` turns A-Z to a-z."""
    data, offsets = text_bytes(texts)
    size = len(data)
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = _LOWER[data] if lower else data
    inside = np.ones(256, bool)
    inside[list(apart)] = False
    word = inside[data]
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return Words(padded, starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of ``k`` words, by the run's first word; runs may cross texts."""
    run, span, out, done = words, 1, None, 0
    while k:
        if k & 1:
            out = run if out is None else join_hashes(out[:max(0, len(run) - done)], run[done:])
            done += span
        k >>= 1
        if k:
            run = join_hashes(run[:max(0, len(run) - span)], run[span:])
            span *= 2
    return out


def whole_runs(first: np.ndarray, k: int) -> np.ndarray:
    """Which runs of ``k`` words lie within one text, by the run's first word."""
    total = int(first[-1])
    whole = np.ones(max(0, total - k + 1), bool)
    for back in range(1, k):
        at = first[1:] - back
        whole[at[(at >= 0) & (at < len(whole))]] = False
    return whole


def per_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of the marks, one for each word or byte, each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[first])


def characters(data: np.ndarray) -> int:
    """The number of characters in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))
