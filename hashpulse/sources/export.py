"""Sending one record per key to an external key-value store, from the executors.

Each task opens its own client and sends its rows in batches, so the
driver never holds the records.  Records are sorted within each task and
batches are numbered per task, which makes a retried or speculative task
send exactly the same batches again; a store that writes batches under
their ``(partition, batch)`` name is therefore idempotent and no record is
lost or counted twice.
"""

from __future__ import annotations

import json
import os
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DirectoryStore:
    """A file-backed key-value store: each export writes its own folder of batches.

    A batch is written to a temporary name and renamed into place, so a
    reader never sees half a batch and a retried batch replaces only the
    file its own export wrote.  Readers keep, per key, the record of the
    latest export, as a key-value store keeps the last put.  The root must
    be a folder every executor can reach.
    """

    def __init__(self, root: str, export_id: str):
        self.folder = os.path.join(root.removeprefix("file:"), f"export={export_id}")
        os.makedirs(self.folder, exist_ok=True)

    def put_batch(self, partition: int, batch: int,
                  records: list[tuple[str, str, int]]) -> None:
        fd, tmp = tempfile.mkstemp(dir=self.folder, prefix=".incoming-")
        with os.fdopen(fd, "w", encoding="utf-8") as out:
            for key, value, ttl in records:
                out.write(json.dumps({"key": key, "value": value, "ttl_seconds": ttl}) + "\n")
        os.replace(tmp, os.path.join(self.folder, f"part-{partition:05d}-{batch:05d}.jsonl"))

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        """The store's current records: per key, the one from the latest export."""
        stored = (spark.read.schema("key string, value string, ttl_seconds bigint, export string")
                  .json(root))
        latest = stored.groupBy("key").agg(
            F.max_by(F.struct("value", "ttl_seconds"), "export").alias("r"))
        return latest.select("key", "r.value", "r.ttl_seconds")


def new_export_id() -> str:
    """A time-ordered export id, so later exports sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def export_keyed(records: DataFrame, open_store: Callable[[], object],
                 ttl_seconds: int = 86400, batch_size: int = 500) -> None:
    """Send ``(key, value)`` rows to the store returned by ``open_store`` on each executor.

    ``open_store`` must be picklable; the store needs a
    ``put_batch(partition, batch, records)`` method.
    """
    def send(rows: Iterable) -> None:
        from pyspark import TaskContext
        partition = TaskContext.get().partitionId()
        store = open_store()
        batch, number = [], 0
        for row in rows:
            batch.append((row["key"], row["value"], ttl_seconds))
            if len(batch) >= batch_size:
                store.put_batch(partition, number, batch)
                batch, number = [], number + 1
        if batch:
            store.put_batch(partition, number, batch)

    records.select("key", "value").sortWithinPartitions("key").foreachPartition(send)
