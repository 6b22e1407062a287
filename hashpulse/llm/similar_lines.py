"""Lines that are nearly the same as an earlier line of any document.

An exact set-similarity join of lines by their words.  Words are ordered by
rarity.  In that order, two lines that are similar enough have a word in common
among the first, rarest words of both, their prefixes.  Of the lines that share
such a word, only those go on whose lengths and whose positions of that word leave
room for the asked similarity, and then those whose parity bitmaps do.  What is
left is compared word for word.

A line that thousands repeat with small changes would give pairs without end.  So
lines of equal words count once, and lines that share one of their rarest words are
first compared with the earliest of them and the one just before.  Only lines that
match neither meet all earlier ones, also those that go themselves.

Everything is built-in expressions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashpulse.llm.staging import small, staged

#: Words are counted in this many hashed classes to tell how rare they are.
CLASSES = 1 << 18
#: By so many of its rarest words a line first meets the earliest line that has them, and the one before it.
RAREST = 8
#: Ranked words below this occur once in all texts, so that no lines meet by them.
TWICE = 1 << 48
BITMAPS = ["bits0", "bits1"]
_PLACE = ["doc_id", "line"]


def _lines(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def _hashed(content: Column) -> Column:
    """The hashes of the different words of a line."""
    hashes = F.transform(F.split(content, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _parity(words: str | Column) -> Column:
    """64 bits; each word flips the one that its hash picks, so that equal words cancel out."""
    def flip(word: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(word, 24).bitwiseAND(63).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(flip(word)))


def _bitmaps(words: str) -> list[Column]:
    """Two parity bitmaps, each of about half the words.

    In one alone, the bits of two lines of 150 words differ no more than those of similar lines may.
    """
    return [_parity(F.filter(words, lambda word: F.shiftright(word, 30).bitwiseAND(1) == half)).alias(name)
            for half, name in enumerate(BITMAPS)]


def _levels(docs: DataFrame) -> DataFrame:
    """One row: for each class of words, a number that grows with how often they occur."""
    word = F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")
    counts = docs.select(word).groupBy(F.xxhash64("word").bitwiseAND(CLASSES - 1).alias("class")).count()
    level = F.least(F.lit(127), F.floor(3 * F.log2("count"))).cast("int").alias("level")
    every = counts.select("class", level).union(docs.sparkSession.range(CLASSES).select("id", F.lit(0)))
    by_class = every.groupBy("class").agg(F.max("level").alias("level"))
    return staged(by_class.agg(F.array_sort(F.collect_list(F.struct("class", "level"))).alias("levels"))
                  .select(F.col("levels.level").alias("levels")), "levels")


def _by_rarity(words: str, levels: str) -> Column:
    """Hashed words, the rarest first; each has its level in the upper bits."""
    def ranked(word: Column) -> Column:
        level = F.coalesce(F.get(levels, word.bitwiseAND(CLASSES - 1).cast("int")), F.lit(0))
        return F.shiftleft(level.cast("long"), 48).bitwiseOR(word.bitwiseAND((1 << 48) - 1))
    return F.sort_array(F.transform(words, ranked))


def _may_match(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """Whether two lines may be similar if the word they meet by is the first that they share.

    Tells by their sizes, the words from that one on, and their bitmaps.
    """
    both = a["size"] + b["size"]
    apart = sum(F.bit_count(a[bits].bitwiseXOR(b[bits])) for bits in BITMAPS)
    return (((100 + percent) * F.least(a["size"] - a["nth"], b["size"] - b["nth"]) >= percent * both)
            & (100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"]))
            & ((100 + percent) * apart <= (100 - percent) * both))


def _words_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The hashed words of the lines at ``places``."""
    return staged(_lines(docs).join(small(staged(places.distinct(), "places")), _PLACE, "left_semi")
                  .select(*_PLACE, _hashed(F.col("content")).alias("words")), "words")


def _similar(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The later lines of those pairs that are similar enough, all words compared."""
    pairs = staged(pairs.distinct(), "pairs")
    places = pairs.select(*_PLACE).union(pairs.select("early_doc_id", "early_line"))
    words = _words_at(docs, places)
    early = words.select(F.col("doc_id").alias("early_doc_id"), F.col("line").alias("early_line"),
                         F.col("words").alias("early_words"))
    shared = F.size(F.array_intersect("words", "early_words"))
    total = F.size("words") + F.size("early_words")
    return (pairs.join(words, _PLACE).join(early, ["early_doc_id", "early_line"])
            .where((100 + percent) * shared >= percent * total).select(*_PLACE).distinct())


def similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line`` (its number, from 0) of the lines to remove.

    ``docs`` needs ``doc_id`` (one row for each) and ``text``; lines are ordered by both.
    Two lines are similar if at least ``percent`` hundredths of the words in either are
    in both.  A line goes if it is similar to any earlier one, whether that one stays or
    not.  Lines without a word never go, nor do those of rows without ``doc_id``.
    """
    docs = docs.select("doc_id", "text")
    lines = _lines(docs).where(F.col("content").rlike(r"[^\x20\x09-\x0D]"))
    marked = lines.select(*_PLACE, F.xxhash64("content").alias("mark"), F.length("content").alias("length"))
    firsts = marked.groupBy("mark", "length").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("n"))
    copies = staged(marked.join(firsts.where("n > 1"), ["mark", "length"])
                    .where(F.struct(*_PLACE) > F.col("first")).select(*_PLACE), "copies")

    levels = _levels(docs)
    words = (lines.join(small(copies), _PLACE, "left_anti").select(*_PLACE, _hashed(F.col("content")).alias("words"))
             .withColumn("size", F.size("words")))
    # A subquery, so that the levels are neither part of the plan's text nor of any row.
    words = words.withColumn("levels", levels.scalar())
    # Similar lines share a word before their last ``percent`` hundredths.
    prefix = F.expr(f"size - ({percent} * size + 99) div 100 + 1").cast("int")
    ranked = words.select(*_PLACE, "size", _by_rarity("words", "levels").alias("ranked"), *_bitmaps("words"))
    prefixes = staged(ranked.select(*_PLACE, "size", *BITMAPS, F.xxhash64("ranked").alias("mark"),
                                    F.slice("ranked", 1, prefix).alias("rarest")), "prefixes")
    same_words = Window.partitionBy("mark", "size").orderBy(*_PLACE)
    equal = staged(prefixes.select(*_PLACE, F.row_number().over(same_words).alias("turn")).where("turn > 1").select(*_PLACE),
                   "equal")
    prefixes = prefixes.join(small(equal), _PLACE, "left_anti")

    own = {name: F.col(name) for name in ("size", "nth", *BITMAPS)}
    by_word = Window.partitionBy("word").orderBy(*_PLACE)
    line = F.struct(*_PLACE, *own)
    met_first = (prefixes.select(*_PLACE, "size", *BITMAPS, F.posexplode(F.slice("rarest", 1, RAREST)).alias("nth", "word"))
                 .where(F.col("word") >= TWICE)
                 .withColumns({"first": F.first(line).over(by_word.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                               "before": F.lag(line).over(by_word)})
                 .where("before is not null")
                 .select(*_PLACE, *own, F.explode(F.array("first", "before")).alias("early"))
                 .where((F.struct(*_PLACE) > F.struct("early.doc_id", "early.line"))
                        & _may_match(own, {name: F.col("early")[name] for name in own}, percent)))
    followers = staged(_similar(met_first.select(
        *_PLACE, F.col("early.doc_id").alias("early_doc_id"), F.col("early.line").alias("early_line")), docs, percent),
        "followers")

    def by_words(rows: DataFrame) -> DataFrame:
        return rows.select(*_PLACE, "size", *BITMAPS, F.posexplode("rarest").alias("nth", "word")).where(F.col("word") >= TWICE)

    late = by_words(prefixes.join(small(followers), _PLACE, "left_anti"))

    def meeting(early: DataFrame) -> DataFrame:
        sides = [{name: F.col(f"{side}.{name}") for name in own} for side in ("late", "early")]
        return late.alias("late").join(
            early.alias("early"), (F.col("late.word") == F.col("early.word")) & _may_match(*sides, percent)
            & (F.struct("late.doc_id", "late.line") > F.struct("early.doc_id", "early.line"))).select(
                "late.doc_id", "late.line", F.col("early.doc_id").alias("early_doc_id"), F.col("early.line").alias("early_line"))

    # Apart, so that the many lines that stay are shuffled once for both sides.
    met = meeting(late).union(meeting(by_words(prefixes.join(small(followers), _PLACE, "left_semi"))))
    return copies.union(equal).union(followers).union(_similar(met, docs, percent)).distinct()


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``removed`` (``doc_id``, ``line``), which :func:`similar_lines` finds.

    All columns stay; ``text`` is null where it was, and empty where no line is left.
    """
    gone = staged(removed.groupBy("doc_id").agg(F.collect_set("line").alias("_gone")), "removed")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    # The array around the lines has them split once for all of a text, not once for each line.
    text = F.get(F.transform(F.array(lines), lambda line: F.array_join(
        F.transform(kept, lambda i: F.get(line, i)), "\n")), F.lit(0))
    return (docs.join(small(gone), "doc_id", "left")
            .withColumn("text", F.when(F.col("_gone").isNotNull() & F.col("text").isNotNull(), text).otherwise(F.col("text")))
            .select(*docs.columns))
