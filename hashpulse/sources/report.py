"""Parquet reports: written by many tasks, replaced as a whole on rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, path: str, codec: str = "snappy") -> None:
    """Write ``df`` as a Parquet folder, replacing any earlier report there.

    Every task writes its own files; nothing is gathered into one task.
    """
    df.write.mode("overwrite").option("compression", codec).parquet(path)


def read_report(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
