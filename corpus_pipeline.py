"""A training corpus from raw documents, in stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse.llm import language_id
from hashpulse.llm.benchmark_overlap import benchmark_overlap
from hashpulse.llm.near_duplicates import near_duplicates
from hashpulse.llm.similar_lines import similar_lines, without_lines
from hashpulse.llm.staging import staged
from hashpulse.llm.token_files import tokenizer_file
from hashpulse.llm.word_table import encode_words
from hashpulse.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those with a ``doc_id`` in ``rejected``."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    found = language_id.identify(docs, language_id.learn(docs))
    return _without(docs, found.where("rejected"))


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing else go."""
    return without_lines(docs, similar_lines(docs)).where(F.col("text").rlike(r"\S"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return _without(docs, benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` text of each document."""
    coded = encode_words(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", unseen_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages for the ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
