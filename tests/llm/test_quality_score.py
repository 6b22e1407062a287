"""Quality scores on held-out labelled documents, and on odd rows made up here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hashpulse.llm import quality_score
from hashpulse.llm.queries import quality_scores


def test_form_keeps_how_a_text_is_set():
    assert quality_score.form("The cat, the DOG dog 1,234 no no no") == b"Ba a, a B a 0,0 a = ="
    assert quality_score.form("") == b""


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null")
    judged = quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in judged if r["quality"] == x] for x in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert above >= 0.97 * len(good) * len(bad)
    assert sum(r["predicted"] == r["quality"] for r in judged) >= 0.95 * len(judged)
    # Calibrated: what the scores add up to is about the number of good documents.
    assert sum(good) + sum(bad) == pytest.approx(len(good), rel=0.05)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "Some text.", "x"), (3, "Some text.", "x"), (3, "Some text.", "x"),
            (4, "é" * 100_000, "x"), (5, "  \n ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    one_kind = spark.createDataFrame([(n, 1) for n in range(6)] + [(3, None), (None, 0)], "doc_id long, quality int")
    for labels in (nothing, one_kind):
        found = quality_score.differences(docs, quality_score.learn(docs, labels))
        scores = found.select("doc_id", quality_score.chance_of_good(found, labels).alias("score")).collect()
        assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    assert {r["score"] for r in found.select(quality_score.chance_of_good(found, nothing).alias("score")).collect()} == {0.5}
    empty = docs.limit(0)
    assert quality_score.differences(empty, quality_score.learn(empty, one_kind)).where(F.lit(True)).count() == 0
