"""How good a text is, by whether it compresses better with good or with bad labelled text.

Two zstandard raw-content dictionaries hold pieces of good and of bad labelled texts.
A text is compressed with each; the difference of the two sizes, as a share of the
larger one, tells which kind it resembles.  Labelled texts that are in no dictionary
then turn differences into chances of being good.

Quality shows in how a text is set rather than in its words, so words are reduced to
their form first: letters to one for each run, and a word that repeats the one before
it to a sign.  This also serves all languages with the same dictionaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts of each kind that a dictionary is made from at most, bytes of each that are gathered, and of the dictionary.
SAMPLE_DOCS = 400
PIECE_BYTES = 4_000
DICTIONARY_BYTES = 64_000
#: Texts are compressed in blocks, so that a long one doesn't become a dictionary of its own.
BLOCK_BYTES = 500

_LOWER, _UPPER, _DIGIT, _AGAIN = b"aB0="
_FORM = bytes(_LOWER if b > 127 or chr(b).islower() else _UPPER if chr(b).isupper() else _DIGIT if chr(b).isdigit() else b
              for b in range(256))


def form(text: str) -> bytes:
    """A text with each run of small letters, capitals or digits as one sign, and repeated words as another."""
    words = text.encode().split(b" ")
    marked = b" ".join([words[0], *[bytes([_AGAIN]) if word == last else word for last, word in zip(words, words[1:])]])
    marked = marked.translate(_FORM)
    for sign in (_LOWER, _UPPER, _DIGIT):
        while bytes([sign, sign]) in marked:
            marked = marked.replace(bytes([sign, sign]), bytes([sign]))
    return marked


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A piece of each text's form, from a place that the text itself decides."""
    for batch in batches:
        pieces = []
        for text in batch["text"]:
            whole = form(text.as_py())
            at = crc32(whole) % max(1, len(whole) - PIECE_BYTES + 1)
            pieces.append(whole[at:at + PIECE_BYTES])
        yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(pieces, pa.binary())], ["quality", "piece"])


@dataclass
class QualityModel:
    """Dictionaries of bad and of good text; an empty one where no text had that label."""

    bad: bytes
    good: bytes

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        how = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, min_match=4, search_log=4, window_log=17, chain_log=16, hash_log=16,
            write_content_size=False, write_checksum=False)
        return [zstandard.ZstdCompressor(compression_params=how, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.bad, self.good)]


def _for_dictionary() -> Column:
    """Whether a labelled document may be in a dictionary; the other half tells what differences mean."""
    return F.xxhash64("doc_id") % 2 == 0


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Dictionaries from the texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) calls good (1) or bad (0).

    Of each kind, ``SAMPLE_DOCS`` documents at most are picked by a hash of ``doc_id``;
    only pieces of those are ever gathered.  Other labels and null texts don't count.
    """
    turn = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labels.where(F.col("quality").isin(0, 1) & _for_dictionary()).select("doc_id", "quality")
              .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= SAMPLE_DOCS).drop("turn"))
    pieces = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
              .select("text", F.col("quality").cast("int").alias("quality"))
              .mapInArrow(_pieces, "quality int, piece binary").collect())

    def joined(quality: int) -> bytes:
        own = sorted(bytes(r["piece"]) for r in pieces if r["quality"] == quality)
        return b"\n".join(piece[:DICTIONARY_BYTES // len(own)] for piece in own)

    return QualityModel(joined(0), joined(1))


def _compared(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = model.compressors()
        for batch in batches:
            out = []
            for text in batch["text"]:
                whole = form(text.as_py() or "")
                blocks = [whole[at:at + BLOCK_BYTES] for at in range(0, len(whole), BLOCK_BYTES)]
                as_bad, as_good = (sum(len(c.compress(block)) for block in blocks) for c in (bad, good))
                out.append((as_bad - as_good) / max(as_bad, as_good, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.float64())], ["doc_id", "difference"])
    return run


def differences(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``difference`` for each row: above 0 if the whole ``text`` is smaller with good text, -1 to 1.

    A null or empty text has 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _compared(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, difference double")


def chance_of_good(found: DataFrame, labels: DataFrame) -> Column:
    """The chance that a text is good, as an expression of its ``difference``.

    A logistic curve through the labelled rows of ``found`` that no dictionary was made
    from; without any it tells 0.5 for all.  Only counts by rounded difference reach the
    driver.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~_for_dictionary()).select("doc_id", "quality")
    counts = found.join(known, "doc_id").groupBy(F.round("difference", 3).alias("x")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count("*").alias("n")).collect()
    base, slope = _logistic([(r["x"], r["good"], r["n"]) for r in counts])
    return 1 / (1 + F.exp(-(F.lit(base) + F.lit(slope) * F.col("difference"))))


def _logistic(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Base and slope of the likeliest curve through ``(x, good, n)``, by Newton's method; a weak prior bounds them."""
    base = slope = 0.0
    prior = 1e-3
    for _ in range(50):
        down_a, down_b, aa, ab, bb = -prior * base, -prior * slope, prior, 0.0, prior
        for x, good, n in counts:
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, base + slope * x))))
            weight = n * p * (1 - p)
            down_a += good - n * p
            down_b += (good - n * p) * x
            aa, ab, bb = aa + weight, ab + weight * x, bb + weight * x * x
        over = aa * bb - ab * ab
        step = (bb * down_a - ab * down_b) / over, (aa * down_b - ab * down_a) / over
        size = max(1.0, abs(step[0]) / 2, abs(step[1]) / 20)
        base, slope = base + step[0] / size, slope + step[1] / size
        if max(map(abs, step)) < 1e-9:
            break
    return base, slope
