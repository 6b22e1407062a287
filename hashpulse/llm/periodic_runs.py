"""Stretches of a text that repeat the same words over and over, whatever their period.

A run is a longest stretch in which words ``q`` apart are equal, at least ``TIMES``
times ``q`` long.  Periods are searched by octaves.  For the periods from ``2^k`` to
``2^(k+1)`` a document is laid out in overlapping tiles around boundaries ``2^(k+1)``
words apart, so close that every run holds ``2^k`` words after some boundary that
come again one period later.  Tiles without such words have no run and go no further.
The others are dealt over the cluster and solved on their own: the Z-function from
the boundary on tells for all periods at once how far words stay equal, and the one
backwards from it tells how far they were.  What a tile finds is a fragment; fragments
of a document and period are stitched where they touch.

A long text so takes many small tasks, and none holds more than one tile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashpulse.llm import words as W
from hashpulse.llm.staging import staged

#: A run is so many periods long, and so many words, at least.
TIMES, LEAST = 4, 6
#: Periods below ``2^FIRST`` words are one scale, with tiles of ``SHORT`` words that overlap by ``TIMES`` periods.
FIRST, SHORT = 4, 960
_OVERLAP = TIMES << FIRST

_TILES_SQL = "mark long, scale int, start int, boundary int, words array<int>"
_FRAGMENTS_SQL = "mark long, period int, start int, stop int"


def z_function(words: Sequence[int]) -> list[int]:
    """For each place, how many words from there on equal those at the start."""
    n = len(words)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < n and words[same] == words[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        z[i] = same
    return z


def _short_tiles(keys: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(text, start, stop, boundary)`` of the tiles that may have a run with a short period."""
    grams = W.gram_hashes(keys, 3)
    # A run of six equal words or more has three of them from a multiple of three on that come again.
    found = [3 * np.flatnonzero(grams[:len(grams) - q:3] == grams[q::3]) for q in range(1, min(1 << FIRST, len(grams)))]
    at = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
    text = np.searchsorted(first, at, side="right") - 1
    own = at - first[text]
    before = (own >= SHORT) & (own % SHORT < LEAST)
    tiles = np.unique(np.stack([np.append(text, text[before]),
                                np.append(own // SHORT, own[before] // SHORT - 1)]), axis=1)
    for nth, tile in tiles.T.tolist():
        start = int(first[nth]) + tile * SHORT
        yield nth, start, min(start + SHORT + _OVERLAP, int(first[nth + 1])), start


def _long_tiles(grams: np.ndarray, first: np.ndarray, scale: int) -> Iterator[tuple[int, int, int, int]]:
    """The same for periods of ``2^scale`` words up to twice that; ``grams`` hashes runs of ``2^scale`` words."""
    apart = 2 << scale
    rows = np.zeros(-(-len(grams) // apart) * apart, np.uint64)
    rows[:len(grams)] = grams
    rows = rows.reshape(-1, apart)
    at = apart * np.flatnonzero((rows[:, apart // 2:] == rows[:, :1]).any(axis=1))
    for boundary, nth in zip(at.tolist(), (np.searchsorted(first, at, side="right") - 1).tolist()):
        yield (nth, max(boundary - apart, int(first[nth])),
               min(boundary + 5 * apart // 2, int(first[nth + 1])), boundary)


def _tiles(sizes: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """``(scale, text, start, stop, boundary)`` of all tiles that may have a run."""
    # With the text's number in it, no word equals one of another text.
    keys = W.join_hashes(W.mix(np.repeat(np.arange(1, len(sizes) + 1, dtype=np.uint64), sizes)), hashes)
    yield from ((0, *tile) for tile in _short_tiles(keys, first))
    grams, scale = W.gram_hashes(keys, 1 << FIRST), FIRST
    while TIMES << scale <= sizes.max(initial=0):
        yield from ((scale, *tile) for tile in _long_tiles(grams, first, scale))
        grams = W.join_hashes(grams[:-(1 << scale)], grams[1 << scale:])
        scale += 1


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed() -> pa.RecordBatch:
        marks, *numbers, words = zip(*rows)
        return pa.RecordBatch.from_arrays([
            pa.array(marks, pa.int64()), *(pa.array(column, pa.int32()) for column in numbers),
            pa.ListArray.from_arrays(np.cumsum([0, *map(len, words)], dtype=np.int32), np.concatenate(words))],
            ["mark", "scale", "start", "boundary", "words"])

    seen: set[int] = set()
    for batch in batches:
        marks = batch["mark"].to_pylist()
        # A copy of a text has the same tiles.
        batch = batch.take(pa.array([i for i, mark in enumerate(marks) if mark not in seen and not seen.add(mark)], pa.int64()))
        for begin, end in W.slices(batch["text"]):
            found, marks = W.split_words(batch["text"][begin:end]), batch["mark"][begin:end].to_pylist()
            first, hashes, rows, size = found.first, found.hashes(), [], 0
            for scale, nth, start, stop, boundary in _tiles(np.diff(first), first, hashes):
                # The words of a tile are numbered, as small numbers that repeat compress well.
                words = np.unique(hashes[start:stop], return_inverse=True)[1].astype(np.int32)
                rows.append((marks[nth], scale, start - int(first[nth]), boundary - start, words))
                size += len(words)
                if size > W.SLICE_BYTES // 4:
                    yield packed()
                    rows, size = [], 0
            if rows:
                yield packed()


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(period, start, stop)``: where words equal those one short period on, if long enough for a run."""
    for period in range(1, min(1 << FIRST, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        starts, stops = (np.flatnonzero(np.diff(same) == turn) for turn in (1, -1))
        long = stops - starts >= max(LEAST, TIMES * period) - period
        yield from ((period, *x) for x in zip(starts[long].tolist(), stops[long].tolist()))


def _long_periods(words: list[int], at: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """The same around the boundary ``at``, for the periods of a scale."""
    least, most = 1 << scale, min(2 << scale, len(words) - at)
    ahead = z_function(words[at:])
    behind = words[at - 1::-1] if at else []
    back = z_function([*behind, -1, *words[:at + most][::-1]])[len(behind) + 1:]
    # A period that is a multiple of a shorter one belongs to that one.
    multiple = [False] * (most + 1)
    for period in range(1, most):
        if ahead[period] >= period and not multiple[period]:
            for longer in range(2 * period, min(most, ahead[period] + period + 1), period):
                multiple[longer] = True
        if period >= least and ahead[period] >= least and not multiple[period]:
            yield period, at - back[most - period], at + ahead[period]


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for mark, scale, start, boundary, words in zip(*(batch[c].to_pylist() for c in ("mark", "scale", "start", "boundary")),
                                                       batch["words"]):
            words = words.values.to_numpy()
            found = _long_periods(words.tolist(), boundary, scale) if scale else _short_periods(words)
            rows += [(mark, period, start + a, start + b) for period, a, b in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
            ["mark", "period", "start", "stop"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """``mark`` and its ``runs``, from fragments that touch or overlap."""
    so_far = Window.partitionBy("mark", "period").orderBy("start", "stop")
    runs = (fragments.withColumn("reached", F.max("stop").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("run", F.count_if(F.expr("reached is null or start > reached")).over(so_far))
            .groupBy("mark", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select("mark", "start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
            .where(f"length >= greatest({LEAST}, {TIMES} * period)"))
    return (runs.groupBy("mark", "start", "length").agg(F.min("period").alias("period")).groupBy("mark")
            .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in W.slices(batch["text"]):
            found = W.split_words(batch["text"][begin:end])
            data, texts = found.data.tobytes(), []
            for nth, runs in enumerate(batch["runs"][begin:end]):
                a, b = int(found.first[nth]), int(found.first[nth + 1])
                keep = np.ones(b - a, bool)
                for run in runs.as_py() or []:
                    keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
                at = a + np.flatnonzero(keep)
                texts.append(b" ".join([data[x:y] for x, y in zip(found.starts[at].tolist(), found.ends[at].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][begin:end], batch["runs"][begin:end], pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document, and its text with each run cut down to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Returns, for each
    row, ``doc_id``, ``runs`` and ``text``.  ``runs`` is an array of ``start`` (word number,
    from 0), ``period`` and ``length``, ordered by the first two, and null where there is
    none; ``period`` is the smallest that the run has.  ``text`` is the words that stay,
    joined by one blank: those that no run holds after its first period.  A null text
    counts as empty.  Runs belong to a text, so repeated rows and rows without ``doc_id``
    have their own.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    # Tiles are small but take long, so their number of tasks is not left to their size.
    parts, place = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["mark", "scale", "start", "boundary"]
    tiles = (texts.select("mark", "text").mapInArrow(_tiled, _TILES_SQL)
             .repartition(parts, *place).dropDuplicates(place))
    runs = staged(_stitched(tiles.mapInArrow(_solved, _FRAGMENTS_SQL)), "runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Runs grow with the texts, so they are never sent to all executors.
    return texts.join(runs.hint("merge"), "mark", "left").select("doc_id", "text", "runs").mapInArrow(
        _collapsed, f"doc_id {kind}, runs {runs.schema['runs'].dataType.simpleString()}, text string")
