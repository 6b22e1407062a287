"""Daily archives: tar files whose members are bz2-compressed JSON-lines files.

A manifest names the archives to load, one per line.  Unpacking runs on
the executors: tasks list the archives' members from the tar headers,
then the members are spread over tasks, and each task streams its members
through a bz2 decoder straight from the archive file (opened through
Arrow's filesystem layer: local disk, HDFS or object stores alike), yielding
lines in bounded Arrow batches.  Neither a whole archive nor a whole member
is ever held in memory or moved through the driver.  Parsing the lines is
left to Spark's JSON functions with a declared schema.

Outcomes other than lines are rows too: a manifest name without an
archive and a member that cannot be decompressed are reported, never
fatal, and lines that are not JSON objects go to quarantine.
"""

from __future__ import annotations

import bz2
import io
import tarfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashpulse.sources.schema import POST_FIELDS
from hashpulse.sources.tables import checkpoint

UNPACKED_DDL = "kind string, archive string, member string, line_no bigint, line string"
MEMBER_SUFFIX = ".json.bz2"
BATCH_ROWS = 4096
#: Compressed bytes that one task reads.
TASK_BYTES = 32 << 20


def manifest_archives(manifest: DataFrame, column: str = "entry") -> DataFrame:
    """Archive names from manifest lines: trimmed of blanks, tabs and carriage
    returns; blank lines and ``#`` comments ignored; a repeated name once."""
    name = F.regexp_replace(F.col(column), r"^[\s\r\n]+|[\s\r\n]+$", "")
    return (manifest.select(name.alias("archive"))
            .where((F.col("archive") != "") & ~F.col("archive").startswith("#"))
            .distinct())


MEMBER_DDL = "kind string, archive string, member string, offset bigint, size bigint"


def read_manifest(spark, path: str) -> DataFrame:
    """Archive names from a manifest text file (one name per line), cleaned as above."""
    return manifest_archives(spark.read.option("lineSep", "\n").text(path), column="value")


def _open(root: str, archive: str):
    import pyarrow.fs as pafs
    uri = f"{root.rstrip('/')}/{archive}".replace("s3a://", "s3://", 1)
    fs, path = pafs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")
    return fs.open_input_file(path)


def _list_members(root: str):
    """Per-partition function: the ``.json.bz2`` members of each archive.

    Only tar headers are read; member data is skipped by seeking, so the
    listing costs a few bytes per member however large the archive.
    """
    def run(batches):
        for pdf in batches:
            rows = []
            for archive in pdf["archive"]:
                try:
                    handle = _open(root, archive)
                except FileNotFoundError:  # any other failure ends the task, so that Spark tries again
                    rows.append(("missing_archive", archive, None, None, None))
                    continue
                with handle, tarfile.open(fileobj=handle, mode="r:") as tar:
                    for info in tar:
                        if info.isfile() and info.name.endswith(MEMBER_SUFFIX) and info.size > 0:
                            rows.append(("member", archive, f"{archive}/{info.name}",
                                         info.offset_data, info.size))
            yield pd.DataFrame(rows, columns=["kind", "archive", "member", "offset", "size"])
    return run


class ReadFailed(RuntimeError):
    """The store failed while a member was read; unlike damaged data, another try may succeed."""


class _MemberSlice(io.RawIOBase):
    """A read-only view of ``size`` bytes at ``offset`` of an open archive file."""

    def __init__(self, handle, offset: int, size: int):
        self._handle, self._left = handle, size
        handle.seek(offset)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if self._left <= 0:
            return 0
        try:
            chunk = self._handle.read(min(len(buffer), self._left))
        except OSError as failure:
            raise ReadFailed(str(failure)) from failure
        buffer[:len(chunk)] = chunk
        self._left -= len(chunk)
        return len(chunk)


def _read_members(root: str, batch_rows: int):
    """Per-partition function: decompress the given members into line rows."""
    def run(batches):
        rows: list[tuple] = []

        def flush():
            frame = pd.DataFrame(rows, columns=["kind", "archive", "member", "line_no", "line"])
            rows.clear()
            return frame

        for pdf in batches:
            for item in pdf.itertuples(index=False):
                if item.kind != "member":
                    rows.append((item.kind, item.archive, None, None, None))
                    continue
                number = 0
                with _open(root, item.archive) as handle:
                    member = io.BufferedReader(_MemberSlice(handle, int(item.offset), int(item.size)))
                    try:
                        with bz2.BZ2File(member) as lines:
                            for number, raw in enumerate(lines, start=1):
                                text = raw[:-1] if raw.endswith(b"\n") else raw
                                rows.append(("line", item.archive, item.member, number,
                                             text.decode("utf-8", errors="replace")))
                                if len(rows) >= batch_rows:
                                    yield flush()
                    except (OSError, EOFError, ValueError):
                        rows.append(("unreadable_member", item.archive, item.member, number, None))
        if rows:
            yield flush()
    return run


def unpack_archives(archives: DataFrame, root: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Rows ``(kind, archive, member, line_no, line)`` for the named archives under ``root``.

    ``kind`` is ``line`` for each line of each ``.json.bz2`` member (empty
    and cut-short lines included, text unchanged), ``missing_archive`` for
    a name with no file, ``unreadable_member`` for a member that does not
    decompress to its end, with the number of its last good line (0 for none).
    A store that cannot be read fails the job.

    Two steps: the archives' members are listed (headers only), then they are
    spread over tasks and decompressed, so an archive that holds a large share
    of the data is split across many tasks instead of landing in one.  The
    number of tasks follows the bytes to read, not the number of archives, as
    thousands of small archives would otherwise cost mostly the start of tasks.
    """
    least = 4 * archives.sparkSession.sparkContext.defaultParallelism
    listing = max(min(archives.count(), least), 1)
    members = checkpoint(archives.repartition(listing).mapInPandas(_list_members(root), MEMBER_DDL))
    size = members.agg(F.sum("size")).first()[0] or 0
    tasks = max(least, size // TASK_BYTES)
    return (members.repartition(tasks, "member").sortWithinPartitions("archive", "offset")
            .mapInPandas(_read_members(root, batch_rows), UNPACKED_DDL))


DELETION_DDL = "delete struct<status:struct<id:bigint>>"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse unpacked lines with the declared post schema and sort them by outcome.

    ``kind`` becomes ``post`` (a JSON object with ``id`` and ``created_at``
    keys), ``notice`` (another JSON object, such as a deletion or rate
    notice), ``quarantine`` (anything that is not a JSON object: cut-short
    or empty lines), or stays ``missing_archive`` / ``unreadable_member``.
    ``deleted_id`` is the post that a line asks to delete, if it does.
    """
    # Columns of their own, so that a line is parsed once and not for each use.
    keys = F.expr("json_object_keys(line)")
    lines = lines.withColumns({"keys": keys, "parsed": F.when(keys.isNotNull(), F.from_json("line", POST_FIELDS))})
    keys, parsed = F.col("keys"), F.col("parsed")
    is_post = F.array_contains(keys, "id") & F.array_contains(keys, "created_at")
    kind = (F.when(F.col("kind") != "line", F.col("kind"))
            .when(keys.isNull(), F.lit("quarantine"))
            .when(is_post, F.lit("post"))
            .otherwise(F.lit("notice")))
    deletion = F.when(keys.isNotNull() & F.col("line").contains('"delete"'), F.from_json("line", DELETION_DDL))
    return lines.select(
        kind.alias("kind"), "archive", "member", "line_no", "line",
        parsed["id"].alias("id"), parsed["created_at"].alias("created_at"),
        parsed["lang"].alias("lang"), parsed["entities"]["hashtags"].alias("hashtags"),
        deletion["delete"]["status"]["id"].alias("deleted_id"))


def ingest(archives: DataFrame, root: str, out: str) -> None:
    """Unpack, parse and store the archives in one pass into a new folder ``out``.

    Everything lands in one Parquet table partitioned by ``kind``: typed
    posts, quarantined lines (with member and line number), missing-archive
    reports, unreadable members and deletion notices.  Other notices are dropped.
    """
    classified = classify_lines(unpack_archives(archives, root))
    kept = classified.where((F.col("kind") != "notice") | F.col("deleted_id").isNotNull()).withColumn(
        "line", F.when(F.col("kind").isin("post", "notice"), F.lit(None)).otherwise(F.col("line")))
    kept.write.mode("errorifexists").partitionBy("kind").parquet(out)


INGESTED_DDL = ("archive string, member string, line_no bigint, line string, id bigint, "
                "created_at string, lang string, "
                "hashtags array<struct<indices:array<bigint>,text:string>>, deleted_id bigint, kind string")


def read_ingested(spark, out: str, kind: str) -> DataFrame:
    """One outcome of :func:`ingest`: ``post``, ``quarantine``, ``missing_archive`` ..."""
    return spark.read.schema(INGESTED_DDL).parquet(out).where(F.col("kind") == kind)


def deleted_ids(spark, out: str) -> DataFrame:
    """The ``id`` of every post that a line of the ingested archives asks to delete, once."""
    return spark.read.schema(INGESTED_DDL).parquet(out).where("deleted_id is not null").select(
        F.col("deleted_id").alias("id")).distinct()


def stage_lines(archives: DataFrame, root: str, out: str) -> None:
    """Unpack the archives to a staged Parquet table of lines, partitioned by ``kind``."""
    unpack_archives(archives, root).write.mode("errorifexists").partitionBy("kind").parquet(out)


def read_staged(spark, out: str, kind: str = "line") -> DataFrame:
    schema = "archive string, member string, line_no bigint, line string, kind string"
    return spark.read.schema(schema).parquet(out).where(F.col("kind") == kind)
