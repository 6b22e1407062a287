"""Runs of repeated words against a plain search of all periods, on texts made up here."""

from __future__ import annotations

import random

from hashpulse.llm.periodic_runs import periodic_runs, z_function


def _plain(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def _texts() -> list[str | None]:
    draw = random.Random(11)
    few, many = "abc", [f"w{i}" for i in range(500)]
    texts = [" ".join(draw.choices(few[:n % 3 + 1], k=draw.randint(0, 60))) for n in range(60)]
    for n in range(60):
        unit = draw.choices(many if n % 2 else few, k=draw.choice([1, 2, 5, 15, 16, 17, 31, 32, 33, 64, 100, 300]))
        times, rest = draw.uniform(3, 9), draw.choices(many, k=draw.randint(0, 90))
        run = (unit * 10)[:int(len(unit) * times)]
        texts.append(" ".join([*rest, *run, *draw.choices(many, k=draw.randint(0, 9)), *run[:len(unit) * 4]]))
    nested = ["x", "x", "x", "x", "x", "x", "y", *draw.choices(many, k=20)] * 5
    texts += [" ".join(nested), "z " * 5000, "one two " * 950 + "three", "é\tü\n" * 9, " \n", "", None]
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    rows = [(n, text, "clash") for n, text in enumerate(texts)] + [(3, texts[62], "clash"), (None, texts[62], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    results = {}
    for n, text in [*enumerate(texts), (None, texts[62])]:
        words = (text or "").split()
        runs = _plain(words)
        gone = {i for start, q, length in runs for i in range(start + q, start + length)}
        results.setdefault(n, []).append((runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    results[3] += results[62]
    for row in found:
        assert ([tuple(r) for r in row["runs"] or []], row["text"]) in results[row["doc_id"]]


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_z_function():
    assert z_function([1, 1, 2, 1, 1, 1]) == [6, 1, 0, 2, 2, 1] and z_function([4]) == [1]
