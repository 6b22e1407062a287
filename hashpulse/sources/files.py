"""Reading JSON-lines files in place: compressed trees and plain folders.

A tree may hold millions of small files.  So the executors list its folders, and
each task reads many small files one after the other; neither the driver nor any
task holds the names or the text of all.  Large files are left to Spark's text
reader, which splits them (bz2 files too).
"""

from __future__ import annotations

import bz2
import io
import re
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashpulse.sources.schema import POST_FIELDS
from hashpulse.sources.tables import checkpoint

#: Files of more bytes are read by Spark's text reader, in parts side by side.
LARGE_FILE = 16 << 20
#: So are files with these endings, which it decompresses.
CODED = (".gz", ".deflate", ".lz4", ".snappy", ".zst")
BATCH_BYTES = 4 << 20
BATCH_FILES = 10_000
BOM = b"\xef\xbb\xbf"


def _store(root: str) -> tuple[pafs.FileSystem, str]:
    root = root.rstrip("/").replace("s3a://", "s3://", 1)
    if "://" not in root:
        root = f"file://{root.removeprefix('file:')}"
    scheme, path = root.split("://", 1)
    return (pafs.LocalFileSystem(), path) if scheme == "file" else pafs.FileSystem.from_uri(root)


def _hidden(name: str) -> bool:
    """Whether Spark's readers leave out a file or folder of this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _choices(pattern: str) -> list[str]:
    """A file name pattern without its ``{a,b}`` groups: one pattern for each choice."""
    group = re.search(r"\{([^{}]*)\}", pattern)
    if not group:
        return [pattern.replace("[^", "[!")]
    return [one for part in group[1].split(",") for one in _choices(pattern[:group.start()] + part + pattern[group.end():])]


def _list_folders(root: str, pattern: str):
    """Per-partition function: the folders (ending with ``/``) and matching files directly in each folder.

    Most folders hold a few files only, so a batch has the contents of many.
    """
    patterns = _choices(pattern)

    def run(batches):
        store, top = _store(root)
        paths, sizes = [], []
        for folders in batches:
            for folder in folders.column("path").to_pylist():
                for entry in store.get_file_info(pafs.FileSelector(f"{top}/{folder}")):
                    name = entry.base_name
                    if _hidden(name):
                        continue
                    if entry.type == pafs.FileType.Directory:
                        paths.append(f"{folder}{name}/")
                        sizes.append(0)
                    elif any(fnmatchcase(name, one) for one in patterns):
                        paths.append(f"{folder}{name}")
                        sizes.append(entry.size)
                if len(paths) >= BATCH_FILES:
                    yield pa.record_batch([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])
                    paths, sizes = [], []
        yield pa.record_batch([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])
    return run


def _files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """``path`` below ``root`` and ``size`` of matching files at any depth; each level's folders are listed side by side."""
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while count := folders.count():
        tasks = min(count, 4 * spark.sparkContext.defaultParallelism)
        found = checkpoint(folders.select("path").repartition(tasks)
                           .mapInArrow(_list_folders(root, pattern), "path string, size long"))
        folders, here = found.where(F.col("path").endswith("/")), found.where(~F.col("path").endswith("/"))
        files = here if files is None else files.union(here)
    return files


def _read_files(root: str):
    """Per-partition function: the lines of the given files, in batches of bounded size."""
    def run(batches):
        store, top = _store(root)
        names, lines, held = [], [], 0
        for batch in batches:
            for name in batch.column("path").to_pylist():
                with store.open_input_stream(f"{top}/{name}", compression=None) as handle:
                    for n, line in enumerate(bz2.BZ2File(handle) if name.endswith(".bz2") else io.BufferedReader(handle)):
                        line = line.removesuffix(b"\n")
                        names.append(name)
                        lines.append(line if n else line.removeprefix(BOM))
                        held += len(line) + len(name)
                        if held >= BATCH_BYTES:
                            yield pa.record_batch([pa.array(names), pa.array(lines, pa.binary())], ["member", "line"])
                            names, lines, held = [], [], 0
        if names:
            yield pa.record_batch([pa.array(names), pa.array(lines, pa.binary())], ["member", "line"])
    return run


def _path_part(root: str) -> str:
    """The path of a folder URI without scheme and authority, without a trailing ``/``."""
    root = root.rstrip("/")
    if "://" in root:
        root = "/" + root.split("://", 1)[1].split("/", 1)[1]
    return root.removeprefix("file:")


def _spark_lines(spark: SparkSession, root: str, paths: list[str], pattern: str) -> DataFrame:
    """``member`` and ``line`` of the files at ``paths``, all at or below ``root``, by Spark's text reader."""
    anchor = _path_part(root) + "/"
    # A plus sign stands for itself in paths, but not in what url_decode takes.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    member = path.substr(F.instr(path, anchor) + F.lit(len(anchor)), F.length(path))
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .option("lineSep", "\n").text(paths))
    return lines.select(member.alias("member"), F.col("value").alias("line"))


def _is_folder(root: str) -> bool:
    """Whether ``root`` is a folder in a store that Arrow can open."""
    try:
        store, top = _store(root)
        return store.get_file_info(top).type == pafs.FileType.Directory
    except (pa.ArrowInvalid, OSError):
        return False


def _tree_lines(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """``member`` (path below ``root``) and ``line`` for every line of the files whose names match ``pattern``."""
    if not _is_folder(root):
        return _spark_lines(spark, root, [root], pattern)
    files = _files(spark, root, pattern).where("size > 0")
    by_spark = (F.col("size") > LARGE_FILE) | F.col("path").rlike("(" + "|".join(map(re.escape, CODED)) + ")$")
    lines = (files.where(~by_spark).select("path").repartition(8 * spark.sparkContext.defaultParallelism)
             .mapInArrow(_read_files(root), "member string, line binary")
             .select("member", F.col("line").cast("string").alias("line")))
    large = [re.sub(r"([\\{}\[\]*?])", r"\\\1", row["path"]) for row in files.where(by_spark).select("path").collect()]
    if large:
        lines = lines.union(_spark_lines(spark, root, [f"{root.rstrip('/')}/{path}" for path in large], pattern))
    return lines


def bz2_tree_lines(spark: SparkSession, root: str, pattern: str = "*.json.bz2") -> DataFrame:
    """Every line of every file matching ``pattern`` at any depth under ``root``.

    ``member`` is the file's path relative to ``root``.  Lines are split on
    ``\\n`` only and kept unchanged; empty files give no rows.
    """
    return _tree_lines(spark, root, pattern)


def json_posts(spark: SparkSession, path: str, corrupt_column: str = "corrupt",
               infer: bool = False) -> DataFrame:
    """Posts from the JSON-lines files under ``path`` (any depth) with a declared schema.

    Post ids are read as 64-bit integers straight from the JSON text, so
    ids above 2^53 stay exact.  Blank lines are skipped; a line that is not
    a JSON object (cut short, a bare value, a top-level array) gives NULL
    fields and its text in ``corrupt``.  With ``infer`` the schema is
    inferred by Spark's JSON reader instead, which costs a full extra pass
    over the files; the four post fields must then be present.
    """
    if infer:
        schema = T.StructType(POST_FIELDS.fields + [T.StructField(corrupt_column, T.StringType())])
        posts = (spark.read.option("recursiveFileLookup", "true")
                 .option("mode", "PERMISSIVE")
                 .option("columnNameOfCorruptRecord", corrupt_column)
                 .option("lineSep", "\n")
                 .json(path))
        if corrupt_column not in posts.columns:
            posts = posts.withColumn(corrupt_column, F.lit(None).cast("string"))
        return posts.select("id", "created_at", "lang",
                            F.col("entities.hashtags").alias("hashtags"), corrupt_column)
    lines = _tree_lines(spark, path, "*").select(F.col("line").alias("value")).where(~F.col("value").rlike("^\\s*$"))
    is_object = F.expr("json_object_keys(value)").isNotNull()
    # The post is a column of its own, so that a line is parsed once and not for each field.
    parsed = lines.select(F.when(is_object, F.from_json("value", POST_FIELDS)).alias("post"),
                          F.when(~is_object, F.col("value")).alias(corrupt_column))
    return parsed.select("post.id", "post.created_at", "post.lang", F.col("post.entities.hashtags").alias("hashtags"),
                         corrupt_column)
