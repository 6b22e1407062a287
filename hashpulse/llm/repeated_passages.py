"""Passages that an earlier document already holds, found by looking up windows of words.

Each text is indexed by blocks of
``BLOCK`` words: of all blocks in a window of ``span`` words the one with the
least hash.  A passage of ``span`` words picks the same block wherever it stands,
so two texts that share one share an indexed block, and only windows around
shared blocks are looked up, by their hashes.  Neighbouring windows with the same
earliest document are then merged into factors.  Every window around a shared block
is looked up, also across the boundary of two factors, so no passage is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashpulse.llm import words as W
from hashpulse.llm.staging import staged

BLOCK = 20


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    least, span = values, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0], 2 * span
    rest = width - span
    return np.minimum(least[:max(0, len(least) - rest)], least[rest:])


def _windows(found: W.Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each window, the hash of its indexed block, and whether it lies within one text."""
    hashes = found.hashes()
    block = min(BLOCK, span)
    blocks = _least_in_window(W.gram_hashes(hashes, block), span - block + 1)
    return W.gram_hashes(hashes, span), blocks, W.whole_runs(found.first, span)


def _indexed(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.slices(batch["text"]):
                found = W.split_words(batch["text"][start:stop])
                hashes, n_words = found.hashes(), np.diff(found.first)
                nth = np.arange(len(hashes)) - np.repeat(found.first[:-1], n_words)
                placed = W.mix(hashes + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                whole = [np.concatenate([[np.uint64(0)], np.cumsum(x)])[found.first] for x in (placed, W.mix(placed))]
                _, blocks, inside = _windows(found, span)
                picked = [np.unique(blocks[a:b][inside[a:b]]) for a, b in
                          zip(found.first[:-1], np.maximum(found.first[:-1], found.first[1:] - span + 1))]
                ends = np.cumsum([0, *map(len, picked)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][start:stop], pa.array(n_words),
                    *(pa.array(np.diff(x).view(np.int64)) for x in whole),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(picked).view(np.int64))),
                ], ["doc_id", "n_words", "whole", "whole_too", "blocks"])
    return run


def _looked_up(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.slices(batch["text"]):
                found = W.split_words(batch["text"][start:stop])
                windows, blocks, inside = _windows(found, span)
                for nth, shared in enumerate(batch["shared"][start:stop]):
                    a, b = found.first[nth], max(found.first[nth], found.first[nth + 1] - span + 1)
                    at = np.flatnonzero(np.isin(blocks[a:b], shared.values.to_numpy().view(np.uint64)) & inside[a:b])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(windows[a:b][at].view(np.int64)),
                        pa.array(np.full(len(at), batch["doc_id"][start + nth].as_py(), np.int64)),
                        pa.array(at.astype(np.int32))], ["window", "doc_id", "start"])
    return run


def _parsed(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = []
            for found in batch["found"]:
                start, source = (found.values.field(name).to_numpy() for name in ("start", "source"))
                order = np.argsort(start)
                start, source = start[order], source[order]
                new = np.flatnonzero(np.diff(start, prepend=-2) + (np.diff(source, prepend=-1) != 0) != 1)
                last = np.append(new[1:], len(start)) - 1
                factors.append([{"start": int(start[a]), "length": int(start[b] - start[a] + span),
                                 "source": int(source[a])} for a, b in zip(new, last)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(factors, _FACTORS)], ["doc_id", "factors"])
    return run


_FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source", pa.int64())]))
_FACTORS_SQL = "array<struct<start int, length int, source long>>"


def repeated_passages(docs: DataFrame, span: int = 50) -> DataFrame:
    """The stretches of each document that documents with a smaller ``doc_id`` hold too.

    ``docs`` needs ``doc_id`` (long, one row for each) and ``text``; other columns
    are left out.  Returns ``doc_id`` and ``factors``, an array of ``start`` (the
    first word, from 0), ``length`` (in words, ``span`` or more) and ``source`` (the
    smallest ``doc_id`` that holds each window of the stretch).  Factors may overlap
    where one ends in the next.  Documents without such stretches, texts of fewer
    than ``span`` words, null texts and rows without ``doc_id`` have no row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    index = staged(texts.mapInArrow(
        _indexed(span), "doc_id long, n_words long, whole long, whole_too long, blocks array<long>")
        .where(F.col("n_words") >= span), "passages")

    # A copy of a whole text is one factor; only the first copy is parsed.
    same = ["n_words", "whole", "whole_too"]
    firsts = index.groupBy(*same).agg(F.min("doc_id").alias("source"), F.count("*").alias("copies"))
    copies = index.drop("blocks").join(firsts.where("copies > 1"), same).where("doc_id > source")
    copies = staged(copies.select("doc_id", "n_words", "source"), "copies")

    held = index.join(copies.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.explode("blocks").alias("block"))
    shared = held.groupBy("block").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = held.join(shared.select("block"), "block").groupBy("doc_id").agg(F.collect_list("block").alias("shared"))
    windows = staged(texts.join(shared, "doc_id").mapInArrow(
        _looked_up(span), "window long, doc_id long, start int"), "windows")
    sources = windows.groupBy("window").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    found = windows.join(sources.drop("last"), "window").where("doc_id > source")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "source")).alias("found"))
    whole = copies.select("doc_id", F.array(F.struct(
        F.lit(0).alias("start"), F.col("n_words").cast("int").alias("length"), "source")).alias("factors"))
    return found.mapInArrow(_parsed(span), f"doc_id long, factors {_FACTORS_SQL}").unionByName(whole)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in W.slices(batch["text"]):
            found = W.split_words(batch["text"][start:stop])
            data, first = found.data.tobytes(), found.first
            removed, texts = [], []
            for nth, factors in enumerate(batch["factors"][start:stop]):
                a, b = first[nth], first[nth + 1]
                keep = np.ones(b - a, bool)
                for factor in factors.as_py() or []:
                    keep[factor["start"]:factor["start"] + factor["length"]] = False
                at = a + np.flatnonzero(keep)
                texts.append(b" ".join([data[x:y] for x, y in zip(found.starts[at].tolist(), found.ends[at].tolist())]))
                removed.append(b - a - len(at))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"][start:stop], pa.array(np.diff(first)), pa.array(removed, pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Each document without the words in ``passages``, as :func:`repeated_passages` returns them.

    Returns ``doc_id``, ``n_words`` (before), ``n_removed`` and ``text``: the words
    that stay, joined by one blank.  A null text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(passages.select("doc_id", "factors"), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")
