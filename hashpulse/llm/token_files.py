"""Token ids of a corpus in compact binary files.

Ids are replaced by their rank by frequency, so that most fit one byte.  Each
document's ranks take one to four bytes each in ``data``; ``control`` holds their
lengths apart, two bits each, four to a byte.  A reader looks the lengths of four
ranks up by one control byte and needs no branches.

The files are Parquet, so that Spark writes them safely to any store: one row for
each document with its place (``part``, ``offset``), ``n_tokens``, ``control`` and
``data``, in ascending order of ``doc_id`` within and across files.  ``ranks``, beside
``documents``, tells the id of each rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashpulse.llm.staging import staged
from hashpulse.llm.wordwise import WordwiseEncoder
from hashpulse.llm.words import slices

#: Spark's default hardly makes packed numbers smaller; this one takes two fifths off.
CODEC = "zstd"

#: Texts are encoded in slices of about this many bytes; longer ones repeat more words.
SLICE_BYTES = 16 << 20

_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
#: The lengths of the four numbers that a control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: Which of its four bytes a number keeps, by how many it has besides the first.
_USED = np.tri(4, dtype=bool)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4", copy=False)
    extra = (numbers > 0xFF).view(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros((len(numbers) + 3) // 4 * 4, np.uint8)
    fours[:len(numbers)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), np.compress(_USED[extra].ravel(), numbers.view(np.uint8)).tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    padded = data + b"\0\0\0"
    fours = np.ndarray((len(data),), "<u4", buffer=padded, strides=(1,)) if data else np.zeros(0, np.uint32)
    return fours[starts] & _MASKS[lengths]


def _encoded(shared: Broadcast, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder: WordwiseEncoder = shared.value
        for batch in batches:
            for start, stop in slices(batch["text"], SLICE_BYTES):
                some = batch.slice(start, stop - start)
                ids, first = encoder.encode_all(some["text"])
                ids = np.insert(ids, first[1:], end)
                places = encoder.kind.itemsize * (first + np.arange(len(first)))
                packed = pa.Array.from_buffers(
                    pa.binary(), len(some), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([some["doc_id"], packed], ["doc_id", "ids"])
    return run


def _counted(size: int, kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for start, stop in slices(batch["ids"]):
                ids = b"".join(batch["ids"].slice(start, stop - start).to_pylist())
                counts += np.bincount(np.frombuffer(ids, kind), minlength=size)
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])
    return run


def _ranked(rank_of: np.ndarray, kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ranks = rank_of[np.frombuffer(ids.as_buffer(), kind)]
                rows.append((part, doc_id, offset, len(ranks), *pack(ranks)))
                offset += len(ranks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), _ROW)], schema=_ROW)
    return run


_ROW = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()),
                  ("control", pa.binary()), ("data", pa.binary())])
_ROW_SQL = "part int, doc_id long, offset long, n_tokens long, control binary, data binary"


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = 0) -> None:
    """Encode the whole ``text`` of each of ``docs`` and write the ids, each document's followed by ``end``.

    ``folder`` must be new; ``tokenizer`` is the path of a byte-level file of the
    tokenizers library.  ``docs`` needs ``doc_id`` (long) and ``text``; other columns are
    left out.  A null or empty text is just ``end``.  Rows without ``doc_id`` come first.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoder = WordwiseEncoder.from_file(tokenizer)
    shared = spark.sparkContext.broadcast(encoder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Encoding takes longest by far, so ids are kept; they are counted, put in order and ranked in place of the texts.
    ids = staged(texts.mapInArrow(_encoded(shared, end), "doc_id long, ids binary"), "ids", CODEC)
    ranked = (ids.mapInArrow(_counted(encoder.size, encoder.kind), "id long, n long").groupBy("id")
              .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").select("id").toPandas()["id"].to_numpy(np.int64))
    rank_of = np.zeros(encoder.size, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    spark.createDataFrame([(ranked.astype("<u4").tobytes(),)], "ids binary").coalesce(1).write.parquet(f"{folder}/ranks")
    (ids.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_ranked(rank_of, encoder.kind), _ROW_SQL).write.option("compression", CODEC).parquet(f"{folder}/documents"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """What :func:`write_tokens` wrote: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit numbers in one binary value.
    """
    id_of = np.frombuffer(bytes(spark.read.parquet(f"{folder}/ranks").first()["ids"]), "<u4")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [id_of[unpack(c.as_py(), d.as_py(), n.as_py())].tobytes()
                   for c, d, n in zip(batch["control"], batch["data"], batch["n_tokens"])]
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["doc_id"], batch["offset"], batch["n_tokens"], pa.array(ids, pa.binary())],
                ["part", "doc_id", "offset", "n_tokens", "ids"])

    rows = spark.read.schema(_ROW_SQL).parquet(f"{folder}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return (rows.mapInArrow(unpacked, "part int, doc_id long, offset long, n_tokens long, ids binary")
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"))


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
