"""BPE through a table of distinct words: each word of a corpus is encoded once.

For tokenizers that drop white space, a text's ids are those of its words in a row.
Documents are dealt into blocks.  Each block lists its distinct words, in shares by
a hash of the word; a share meets the lists of all blocks, encodes each of its words
once and returns the ids in the order of the lists.  Back in its block, a word's place in
the list tells its ids, and a table of pieces by id turns them into text again.

So what is shuffled is the texts, once, and the distinct words of each block, but no
row for each word that occurs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hashpulse.llm.token_files import pack, unpack

#: Bytes of text in a block, about, and shares of the distinct words.
BLOCK_BYTES = 8 << 20
SHARES = 256


def _dealt(words: set[bytes]) -> list[list[bytes]]:
    """Distinct words by share, each share in order."""
    shares: list[list[bytes]] = [[] for _ in range(SHARES)]
    for word in words:
        shares[crc32(word) % SHARES].append(word)
    for share in shares:
        share.sort()
    return shares


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts are shuffled in zstandard frames, which are a third smaller than Spark's own shuffle blocks."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = [compress(text.as_buffer()) if text.is_valid else None for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["block"], batch["doc_id"], pa.array(packed, pa.binary())], ["block", "doc_id", "text"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, set[bytes]] = {}
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for block, text in zip(batch["block"].to_pylist(), batch["text"]):
            if text.is_valid:
                found.setdefault(block, set()).update(decompress(text.as_buffer()).split())
    for block, words in found.items():
        lists = [(share, b" ".join(words)) for share, words in enumerate(_dealt(words)) if words]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(lists), block)), pa.array([x for x, _ in lists], pa.int32()),
             pa.array([x for _, x in lists], pa.binary())], ["block", "share", "words"])


class WordEncoder:
    """The ids of single words, many at a time."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [(t["content"], t["id"]) for t in json.loads(definition)["added_tokens"] if t["special"]]
        self.between, self.between_id = special[-1] if special else ("", -1)
        self.known: dict[bytes, np.ndarray] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode words together, parted by a special token; those that hold it, one by one."""
        new = [w for w in words if w not in self.known]
        mark = self.between.encode()
        plain = [w for w in new if mark and mark not in w]
        for word in new if not mark else [w for w in new if mark in w]:
            self.known[word] = self._ids(word.decode())
        if plain:
            ids = self._ids(self.between.join(w.decode() for w in plain))
            ends = np.flatnonzero(ids == self.between_id)
            for word, start, end in zip(plain, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=True):
                self.known[word] = ids[start:end]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


def _encoded(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = WordEncoder(definition), None
        for batch in batches:
            rows = []
            for share, words in zip(batch["share"].to_pylist(), batch["words"]):
                if share != last:  # no word is in two shares
                    encoder.known.clear()
                    last = share
                words = words.as_buffer().to_pybytes().split()
                encoder.learn(words)
                ids = [encoder.known[w] for w in words]
                counts = np.array([len(x) for x in ids])
                rows.append([*pack(counts), *pack(np.concatenate(ids))])
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["share"], *(pa.array(column, pa.binary()) for column in zip(*rows))],
                ["block", "share", "count_control", "counts", "id_control", "ids"])
    return run


def _assembled(pieces: list[str]):
    def run(docs: pa.Table, coded: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        frames = [text.as_buffer() if text.is_valid else None for text in docs["text"]]

        def texts() -> Iterator[list[bytes]]:
            """The words of each text; never those of all at once, as they take ten times the text's memory."""
            return (decompress(frame).split() if frame is not None else [] for frame in frames)

        distinct: set[bytes] = set()
        for words in texts():
            distinct.update(words)
        lists = _dealt(distinct)
        del distinct
        # One table of words for both columns: first their ids, then the text in place of them.
        known: dict[bytes, bytes | str] = {}
        for share, *packed in zip(*(coded[name] for name in ("share", "count_control", "counts", "id_control", "ids"))):
            words, lists[share.as_py()] = lists[share.as_py()], []
            count_control, counts, id_control, ids = (x.as_py() for x in packed)
            counts = unpack(count_control, counts, len(words)).astype(np.int64)
            ends = 4 * np.cumsum(counts)
            ids = unpack(id_control, ids, int(ends[-1]) // 4).tobytes()
            for word, start, end in zip(words, (ends - 4 * counts).tolist(), ends.tolist(), strict=True):
                known[word] = ids[start:end]
        ids = pa.array([b"".join([known[w] for w in words]) for words in texts()], pa.large_binary()).cast(pa.binary())
        for word, own in known.items():
            known[word] = " ".join([pieces[i] for i in np.frombuffer(own, "<u4").tolist()])
        decoded = pa.array([" ".join([t for w in words if (t := known[w])]) for words in texts()], pa.string())
        return pa.table({"doc_id": docs["doc_id"], "ids": ids, "decoded": decoded})
    return run


def encode_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of each document's whole ``text``.

    ``tokenizer`` is the path of a file of the tokenizers library, for one that drops
    white space and joins pieces by a blank.  ``ids`` are little-endian unsigned 32-bit
    numbers in one binary value, without added special tokens; ``decoded`` is the text
    that they stand for.  A null or empty text has none.  Repeated rows stay.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select(block, "doc_id", "text").mapInArrow(
        _compressed, f"block long, doc_id {kind}, text binary").repartition(blocks, "block")
    coded = (dealt.mapInArrow(_listed, "block long, share int, words binary").repartition("share").sortWithinPartitions("share")
             .mapInArrow(_encoded(definition),
                         "block long, share int, count_control binary, counts binary, id_control binary, ids binary"))
    return dealt.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(
        _assembled(pieces), f"doc_id {kind}, ids binary, decoded string")
