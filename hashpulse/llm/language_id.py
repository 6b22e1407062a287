"""Language of a text, by how well it compresses with words of each language.

Each language has a zstandard raw-content dictionary: its most usual words, the
most frequent last.  A text goes to the language whose dictionary makes it
smallest.  Case, digits and signs are taken out first, and the text is compressed
in blocks, so that a long text doesn't become a dictionary of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What is predicted where a text is null or has no letter.
UNDETERMINED = "und"
#: Documents that each language learns from, and bytes of its dictionary.
SAMPLE_DOCS = 400
DICTIONARY_BYTES = 16_000
BLOCK_BYTES = 2_000
#: A text whose two best sizes differ by a smaller share is rejected.  For short texts that means equal
#: sizes: of held-out documents, more than half of those with under 50 letters, and none with 50 to 400.
NARROW = 0.002

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def plain(text: str) -> bytes:
    """The letters of a text in lower case, its words parted by one blank."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def dictionary(texts: Iterator[str]) -> bytes:
    """The words that most of the texts have, up to ``DICTIONARY_BYTES``, the most frequent last."""
    counts: Counter[bytes] = Counter()
    for text in texts:
        counts.update(set(plain(text).split()))
    words, size = [], 0
    for word, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        size += len(word) + 1
        if size > DICTIONARY_BYTES:
            break
        words.append(word)
    return b" ".join([b"", *reversed(words), b""])


@dataclass
class LanguageModel:
    """A dictionary for each language, the language with most documents first."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        how = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, min_match=4, search_log=4, window_log=17, chain_log=16, hash_log=16,
            write_content_size=False, write_checksum=False)
        return {lang: zstandard.ZstdCompressor(compression_params=how, dict_data=zstandard.ZstdCompressionDict(
            words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for lang, words in self.dictionaries.items()}


def learn(docs: DataFrame) -> LanguageModel:
    """Dictionaries from documents with ``doc_id``, ``text`` and ``lang``; rows without text or ``lang`` don't count.

    Each language learns from ``SAMPLE_DOCS`` documents at most, picked by a hash of
    ``doc_id``; this bound is all that is ever gathered in one place.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (known.select("doc_id", "lang").withColumn("turn", F.row_number().over(turn))
              .where(F.col("turn") <= SAMPLE_DOCS).select("doc_id", "lang"))
    sample = known.join(F.broadcast(picked), ["doc_id", "lang"])

    def build(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "words": [dictionary(group["text"])]})

    words = {r["lang"]: bytes(r["words"]) for r in
             sample.groupBy("lang").applyInPandas(build, "lang string, words binary").collect()}
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    return LanguageModel({lang: words[lang] for lang in sorted(words, key=lambda x: (-sizes[x], x))})


def _predicted(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            langs, scores, rejected = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                letters = plain(text)
                if not compressors or not any(c.isalpha() for c in text):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                blocks = [letters[at:at + BLOCK_BYTES] for at in range(0, max(1, len(letters)), BLOCK_BYTES)]
                sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in compressors.items()}
                best = min(sizes, key=sizes.get)
                others = [size for lang, size in sizes.items() if lang != best]
                margin = 1 - sizes[best] / min(others) if others else 1.0
                langs.append(best)
                scores.append(margin)
                rejected.append(margin < NARROW)
            columns = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], [*columns, "lang_pred", "score", "rejected"])
    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each document's whole ``text``, beside its ``doc_id``.

    Returns ``doc_id``, ``lang_pred`` (``und`` if the text is null or has no letter,
    or if nothing was learned), ``score`` (by what share the best size is below the
    next, 0 to 1) and ``rejected``: undetermined, or as good as equally small with
    another language.  Where sizes are equal, the language with most documents wins.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predicted(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
                           "score double, rejected boolean")
