"""Ready-to-run corpus jobs over a folder of tables; each returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse.llm import language_id, quality_rules, quality_score
from hashpulse.llm.benchmark_overlap import benchmark_overlap
from hashpulse.llm.centroid_clusters import centroid_clusters
from hashpulse.llm.near_duplicates import near_duplicates
from hashpulse.llm.repeated_passages import repeated_passages, without_passages
from hashpulse.llm.secret_scan import secret_spans
from hashpulse.llm.similar_lines import similar_lines, without_lines
from hashpulse.llm.staging import staged
from hashpulse.llm.token_files import read_tokens, tokenizer_file, write_tokens
from hashpulse.llm.url_rules import judge_urls
from hashpulse.llm.word_table import encode_words
from hashpulse.sources.tables import new_work_dir, read_table

#: Hosts with path prefixes, and what holds under them.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document holds."""
    docs = read_table(spark, tables_dir, "documents")
    cut = without_passages(docs, repeated_passages(docs, span=50))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the documents with a known one."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    found = language_id.identify(docs, language_id.learn(docs.where("not held_out")))
    return found.select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
        "lang_pred", "score", "rejected")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that fail fixed limits, or cutoffs learned from labelled documents of their language."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    measured = staged(quality_rules.measured(docs).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")), "measures")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    chosen = quality_rules.cutoffs(measured.where("not base_failed").join(labels, "doc_id"))
    return measured.withColumn("kept", ~F.col("base_failed") & quality_rules.passes(chosen)).drop("stratum")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as binary token files, and where each document stands in them."""
    folder = f"{new_work_dir(spark, 'tokens')}/corpus"
    write_tokens(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end=0)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that are nearly the same as an earlier line."""
    docs = read_table(spark, tables_dir, "documents")
    return without_lines(docs, similar_lines(docs))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    found = encode_words(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with a digest of each one's centroid."""
    found = centroid_clusters(read_table(spark, tables_dir, "embeddings"), k=8, rounds=10, salt="3:")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    found = staged(quality_score.differences(docs, quality_score.learn(docs, labels)), "differences")
    return found.select("doc_id", held_out.alias("held_out"),
                        quality_score.chance_of_good(found, labels).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
