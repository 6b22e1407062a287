"""Groups of documents whose sets of word shingles are nearly the same.

Fast similarity sketches of the shingle sets are cut into bands; documents that
agree in a band share a bucket.  Candidates are confirmed on their full sets.

Groups of copies may be very large, so a bucket is never expanded into all its
pairs.  Documents with equal sets count as one.  Each bucket first compares its
members with one centre, the member that shares most buckets with others.  Only
members that are still in different groups after that are compared with each
other, and only if the shingles that a document shares with any candidate at all
leave room for the asked similarity.  That bound is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashpulse.llm import words as W
from hashpulse.llm.components import components
from hashpulse.llm.sketches import band_hashes, sketch_sets
from hashpulse.llm.staging import small, staged

#: Coordinates of a sketch, and the accepted chance that a pair just similar enough shares no band.
SKETCH_SIZE = 120
MISSED = 2e-6


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted set of hashed ``k``-word shingles of each text, lower-cased in A-Z.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    found = W.split_words(texts, lower=True)
    hashes = found.hashes()
    grams = W.gram_hashes(hashes, k)
    sets = []
    for start, stop in zip(found.first[:-1], found.first[1:]):
        n = stop - start
        if n >= k:
            sets.append(np.unique(grams[start:stop - k + 1]))
        else:
            sets.append(W.gram_hashes(hashes[start:stop], int(n)) if n else hashes[:0])
    return sets


def band_rows(similarity: float, size: int = SKETCH_SIZE) -> int:
    """Coordinates per band: the most that keep the chance of a missed pair below ``MISSED``."""
    fits = [r for r in range(1, 13) if size % r == 0 and (1 - similarity ** r) ** (size // r) <= MISSED]
    return max(fits, default=1)


def _sketched(k: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.slices(batch["text"]):
                sets = shingle_sets(batch["text"][start:stop], k)
                sizes = np.array([len(s) for s in sets])
                owner = np.repeat(np.arange(len(sets)), sizes)
                bands = band_hashes(sketch_sets(np.concatenate(sets), owner, len(sets), SKETCH_SIZE), rows)
                ends = np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][start:stop],
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(W.mix(s)) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                ], ["doc_id", "n_shingles", "sum", "xor", "bands"])
    return run


def _with_sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.slices(batch["text"]):
                sets = shingle_sets(batch["text"][start:stop], k)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "shingles"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["a_set"], batch["b_set"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "a_set", "b_set").mapInArrow(
        _similar(percent), "a long, b long")


def _links(texts: DataFrame, sketches: DataFrame, k: int, percent: int) -> DataFrame:
    """Links that join all similar documents of ``sketches``, which holds one document for each set."""
    each = sketches.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    shared = each.groupBy("band", "hash").agg(F.count("*").alias("members")).where("members > 1")
    members = staged(each.join(shared, ["band", "hash"]), "buckets")
    company = staged(members.groupBy("doc_id").agg(F.sum("members").alias("company")), "company")
    sets = staged(texts.join(small(company.select("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_with_sets(k), "doc_id long, shingles binary"), "shingles")

    centres = members.join(company, "doc_id").groupBy("band", "hash").agg(
        F.max(F.struct("company", -F.col("doc_id"))).alias("most"))
    centres = centres.select("band", "hash", (-F.col("most.col2")).alias("b"))
    to_centre = (members.join(centres, ["band", "hash"]).where("doc_id <> b")
                 .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct())
    links = staged(_confirmed(to_centre, sets, percent), "links")

    group = F.coalesce("component", "doc_id").alias("group")
    grouped = members.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "hash", "doc_id", "n_shingles", group)
    mixed = grouped.groupBy("band", "hash").agg(
        F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = staged(grouped.join(mixed.select("band", "hash"), ["band", "hash"]), "apart")

    # A shingle that only one of the candidates has can't be in any intersection.
    unpacked = sets.join(apart.select("doc_id").distinct(), "doc_id").mapInArrow(_unpacked, "doc_id long, shingle long")
    held = unpacked.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
    alone = held.where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    room = apart.join(alone, "doc_id", "left").withColumn(
        "room", F.col("n_shingles") - F.coalesce("alone", F.lit(0))).drop("alone", "n_shingles").join(
        sketches.select("doc_id", "n_shingles", "bands"), "doc_id")
    room = staged(room.where(100 * F.col("room") >= percent * F.col("n_shingles")), "room")
    one, other = room.alias("one"), room.alias("other")
    most = F.least("one.room", "other.room")
    first_shared = F.array_position(F.zip_with("one.bands", "other.bands", lambda x, y: x == y), True) - 1
    rest = one.join(other, (F.col("one.band") == F.col("other.band")) & (F.col("one.hash") == F.col("other.hash"))
                    & (F.col("one.doc_id") > F.col("other.doc_id")) & (F.col("one.group") != F.col("other.group"))
                    & (100 * most >= percent * (F.col("one.n_shingles") + F.col("other.n_shingles") - most))
                    & (F.col("one.band") == first_shared))
    rest = rest.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()
    return links.unionByName(_confirmed(rest, sets, percent))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, packed in zip(batch["doc_id"], batch["shingles"]):
            shingles = np.frombuffer(packed.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(shingles), doc_id.as_py())), pa.array(shingles)], ["doc_id", "shingle"])


def near_duplicates(docs: DataFrame, percent: int = 80, k: int = 5) -> DataFrame:
    """Each document's group of near duplicates.

    ``docs`` needs ``doc_id`` (long, one row for each) and ``text``; other
    columns are left out.  Two documents are linked if at least ``percent``
    hundredths of the ``k``-word shingles in either are in both.  Returns

    * ``doc_id``,
    * ``n_shingles``: the size of its set of shingles,
    * ``component_id``: the smallest ``doc_id`` that links lead to, its own included,
    * ``kept``: whether it is that one.

    A null, empty or blank text has no shingles and no links; a text shorter than
    ``k`` words is linked with those of the same words.  A row without ``doc_id``
    stays alone, with a null ``component_id``, and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(texts.mapInArrow(
        _sketched(k, band_rows(percent / 100)),
        "doc_id long, n_shingles long, sum long, xor long, bands array<long>"), "sketches")
    with_set = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum", "xor"]
    firsts = with_set.groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = staged(firsts, "firsts")
    distinct = with_set.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    found = components(_links(texts.where("doc_id is not null"), distinct, k, percent))
    named = firsts.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.drop("bands").join(named, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
