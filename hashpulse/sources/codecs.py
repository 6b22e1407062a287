"""Finding the compression codec actually used by the files of a Parquet table.

Rows are counted per file from the scan's ``_metadata.file_path`` column and
each file's footer is read by the executors (one small read per file), so a
table with many thousands of files needs no loop on the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _full_uri(uri: str) -> str:
    """``file:/a/b`` (as Hadoop prints local paths) to ``file:///a/b``."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    return uri if "://" in uri else f"file://{uri}"


def _footer_codecs(batches):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    for pdf in batches:
        codecs = []
        for uri in pdf["path"]:
            fs, path = pafs.FileSystem.from_uri(_full_uri(uri))
            meta = pq.ParquetFile(fs.open_input_file(path)).metadata
            names = {meta.row_group(g).column(c).compression.lower()
                     for g in range(meta.num_row_groups)
                     for c in range(meta.num_columns)}
            codecs.append(",".join(sorted(names)) if names else None)
        yield pd.DataFrame({"path": pdf["path"], "rows": pdf["rows"], "codec": codecs})


def file_codecs(spark: SparkSession, path: str, schema: str, where: str = "true") -> DataFrame:
    """``(path, rows, codec)`` for every data file of the Parquet table at ``path`` with rows that fit ``where``."""
    files = (spark.read.schema(schema).parquet(path).where(where)
             .select(F.col("_metadata.file_path").alias("path"))
             .groupBy("path").agg(F.count(F.lit(1)).alias("rows")))
    return files.mapInPandas(_footer_codecs, "path string, rows long, codec string")


def table_codec(spark: SparkSession, path: str, schema: str, where: str = "true") -> DataFrame:
    """One row: the distinct codecs of the table's files (joined with ``,``) and its rows."""
    return file_codecs(spark, path, schema, where).agg(
        F.array_join(F.array_sort(F.collect_set("codec")), ",").alias("codec"),
        F.sum("rows").alias("rows"))
