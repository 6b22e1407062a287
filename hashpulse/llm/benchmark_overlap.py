"""Documents that hold passages of benchmark items, found by winnowing.

Of every ``w`` neighbouring ``k``-word runs of a text the one with the least hash is
its fingerprint.  Two texts that share ``w + k - 1`` words in a row share a
fingerprint, wherever the passage stands, so no shared window is missed.  Only
documents with a fingerprint of the benchmark are compared word for word.

Everything is built-in expressions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.llm.staging import small, staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: ASCII but for letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Words of the runs that are hashed, if windows are at least that long.
RUN = 5


def _words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none if it is null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), ""),
                      F.array().cast("array<string>"))


def _each_run(values: Column, k: int, of_run) -> Column:
    """``of_run`` applied to each run of ``k`` neighbouring elements."""
    starts = F.when(F.size(values) >= k, F.sequence(F.lit(1), F.size(values) - (k - 1)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: of_run(F.slice(values, i, k)))


def _fingerprints(rows: DataFrame, span: int) -> DataFrame:
    """``rows`` with ``words`` turned into one row for each ``fingerprint``."""
    k = min(RUN, span)
    others = [c for c in rows.columns if c != "words"]
    hashed = rows.select(*others, _each_run(F.col("words"), k, F.xxhash64).alias("runs"))
    return hashed.select(*others, F.explode(F.array_distinct(
        _each_run(F.col("runs"), span - k + 1, F.array_min))).alias("fingerprint"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` has ``doc_id`` (one row for each) and ``text``, ``benchmark`` has
    ``item_id`` and ``text``; other columns are left out.  A window is ``span`` words of an
    item in a row; an item of fewer words is one window, one without words has none.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a window's occurrence) and
    ``items``, the ids of items with an occurring window as sorted strings.  A null
    text has no words; rows without ``doc_id`` are never hit.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
    items = staged(items.where(F.size("words") > 0), "items")
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(span)).alias("n")).distinct().collect()]
    texts = docs.select("doc_id", "text")
    counted = texts.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    no_items = F.array().cast("array<string>")
    if not lengths:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), no_items.alias("items"))

    marks = staged(_fingerprints(items.select("words"), min(lengths)).distinct(), "fingerprints")
    worded = texts.where("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words"))
    suspects = staged(_fingerprints(worded, min(lengths)).join(small(marks), "fingerprint", "left_semi")
                      .select("doc_id").distinct(), "suspects")
    suspected = staged(texts.join(small(suspects), "doc_id", "left_semi")
                       .select("doc_id", _words(F.col("text")).alias("words")), "suspected")

    hits = None
    for length in lengths:
        def joined(words: Column) -> Column:
            return F.array_join(words, " ")

        of_length = items.where(F.size("words") == length if length < span else F.size("words") >= length)
        windows = staged(of_length.select(
            "item_id", F.explode(_each_run(F.col("words"), length, joined)).alias("window")).distinct(), "windows")
        found = suspected.select("doc_id", F.posexplode(_each_run(F.col("words"), length, joined)).alias("start", "window")).join(
            small(windows), "window").select("doc_id", "item_id", "start", (F.col("start") + length).alias("end"))
        hits = found if hits is None else hits.unionByName(found)

    # Stretches may overlap: going by their starts, each adds what lies behind the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen["to"], x["end"]).alias("to"),
            (seen["n"] + F.greatest(x["end"] - F.greatest(seen["to"], x["start"]), F.lit(0))).alias("n")),
        lambda seen: seen["n"])
    hit = hits.groupBy("doc_id").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return counted.join(hit, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", no_items).alias("items"))
