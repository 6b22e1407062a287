"""Archive unpacking, bz2 trees and JSON files built by the test, odd rows included.

All posts, ids and lines below are made up for the test.
"""

from __future__ import annotations

import bz2
import io
import json
import os
import tarfile

import pyarrow as pa
import pytest

from hashpulse.sources import archives, files
from hashpulse.sources.files import bz2_tree_lines, json_posts

BIG_ID = 1576011970801303553  # above 2^53: must survive exactly

POST = json.dumps({"created_at": "Sat Oct 01 00:51:49 +0000 2022", "id": BIG_ID, "lang": "en",
                   "entities": {"hashtags": [{"text": "quojo", "indices": [64, 70]}]}})
NOTICE = json.dumps({"delete": {"status": {"id": 5}}})
CUT = POST[:40]


def _tar(path, members):
    with tarfile.open(path, "w") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def _lines(*lines):
    return bz2.compress("".join(f"{x}\n" for x in lines).encode())


def _build(root):
    os.makedirs(root, exist_ok=True)
    _tar(f"{root}/a.tar", {
        "2022/10/01/00/00-00.json.bz2": _lines(POST, NOTICE, "", CUT, POST),
        "2022/10/01/00/00-01-e.json.bz2": b"",
        "2022/10/01/00/README.txt": b"not a member to read",
        "2022/10/01/00/00-02.json": b"{}\n",
        "2022/10/01/00/00-03.json.bz2": b"this is not bz2",
    })
    _tar(f"{root}/b.tar", {"2022/10/02/00/00-00.json.bz2": _lines(POST)})


def test_manifest_names(spark):
    manifest = spark.createDataFrame(
        [(" a.tar ",), ("a.tar\r",), ("",), ("# comment",), ("b.tar",), ("gone.tar",), ("\tb.tar",)],
        "entry string")
    assert sorted(r[0] for r in archives.manifest_archives(manifest).collect()) == [
        "a.tar", "b.tar", "gone.tar"]


def test_unpack_and_ingest(spark, scratch):
    root = os.path.join(scratch, "archives")
    _build(root)
    names = spark.createDataFrame([("a.tar",), ("b.tar",), ("gone.tar",)], "archive string")
    unpacked = archives.unpack_archives(names, root).collect()
    kinds = sorted((r["kind"], r["member"], r["line_no"]) for r in unpacked)
    assert kinds == [
        ("line", "a.tar/2022/10/01/00/00-00.json.bz2", 1),
        ("line", "a.tar/2022/10/01/00/00-00.json.bz2", 2),
        ("line", "a.tar/2022/10/01/00/00-00.json.bz2", 3),
        ("line", "a.tar/2022/10/01/00/00-00.json.bz2", 4),
        ("line", "a.tar/2022/10/01/00/00-00.json.bz2", 5),
        ("line", "b.tar/2022/10/02/00/00-00.json.bz2", 1),
        ("missing_archive", None, None),
        ("unreadable_member", "a.tar/2022/10/01/00/00-03.json.bz2", 0),
    ]
    out = os.path.join(scratch, "ingested")
    archives.ingest(names, root, out)
    posts = archives.read_ingested(spark, out, "post").collect()
    assert sorted((r["member"].split("/")[0], r["line_no"], r["id"]) for r in posts) == [
        ("a.tar", 1, BIG_ID), ("a.tar", 5, BIG_ID), ("b.tar", 1, BIG_ID)]
    quarantined = archives.read_ingested(spark, out, "quarantine").collect()
    assert sorted((r["line_no"], r["line"]) for r in quarantined) == [(3, ""), (4, CUT)]
    missing = archives.read_ingested(spark, out, "missing_archive").collect()
    assert [r["archive"] for r in missing] == ["gone.tar"]


def test_bz2_tree_reads_every_file_in_place(spark, scratch):
    root = os.path.join(scratch, "tree")
    for rel, data in {"x/1/a.json.bz2": _lines(POST, ""), "x/2/b.json.bz2": _lines(NOTICE),
                      "x/2/c.json.bz2": b"", "x/2/d.json": b"{}\n", "y.json.bz2": _lines(CUT)}.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as out:
            out.write(data)
    got = sorted(tuple(r) for r in bz2_tree_lines(spark, root).collect())
    assert got == sorted([("x/1/a.json.bz2", POST), ("x/1/a.json.bz2", ""),
                          ("x/2/b.json.bz2", NOTICE), ("y.json.bz2", CUT)])


def test_files_of_any_name_and_size_are_read_alike(spark, scratch, monkeypatch):
    """Small files one after the other, large ones by Spark; the driver holds the names of the large ones only."""
    root = os.path.join(scratch, "a tree")
    names = ["x y/a+b.json.bz2", "x y/100%.json.bz2", "z[1]/{c}.json.bz2", "z[1]/_hidden.json.bz2", ".old/d.json.bz2"]
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as out:
            out.write(_lines(POST, "", CUT))
    expected = sorted((name, line) for name in names[:3] for line in (POST, "", CUT))
    small = bz2_tree_lines(spark, root)
    assert sorted(map(tuple, small.collect())) == expected
    assert not small.inputFiles()
    monkeypatch.setattr(files, "LARGE_FILE", 0)
    large = bz2_tree_lines(spark, root, "*.{json,txt}.bz2")
    assert sorted(map(tuple, large.collect())) == expected
    assert len(large.inputFiles()) == 3


def test_json_posts_keep_big_ids_and_mark_corrupt_lines(spark, scratch):
    folder = os.path.join(scratch, "json", "deep")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.jsonl"), "w") as out:
        out.write("\n".join([POST, NOTICE, "", "   ", "\t", CUT, "17", f"[{POST}]"]) + "\n")
    rows = json_posts(spark, os.path.join(scratch, "json")).collect()
    assert len(rows) == 5
    assert [r["id"] for r in rows if r["corrupt"] is None] == [BIG_ID, None]
    assert sorted(r["corrupt"] for r in rows if r["corrupt"] is not None) == sorted(
        ["17", CUT, f"[{POST}]"])


def test_json_posts_leave_file_names_to_the_executors(spark, scratch):
    for n in range(20):
        os.makedirs(os.path.join(scratch, "many", str(n % 3)), exist_ok=True)
        with open(os.path.join(scratch, "many", str(n % 3), f"{n}.jsonl"), "w") as out:
            out.write(f"{POST}\n")
    posts = json_posts(spark, os.path.join(scratch, "many"))
    assert not posts.inputFiles()
    assert [r["id"] for r in posts.collect()] == [BIG_ID] * 20


def test_folders_with_few_files_are_listed_in_one_batch(scratch):
    names = [f"{n}/" for n in range(30)]
    for name in names:
        os.makedirs(os.path.join(scratch, "folders", name, "deeper"))
        with open(os.path.join(scratch, "folders", name, "a.jsonl"), "wb") as out:
            out.write(b"{}\n")
    folders = pa.record_batch([pa.array(names)], ["path"])
    found = list(files._list_folders(os.path.join(scratch, "folders"), "*.jsonl")(iter([folders])))
    assert len(found) == 1
    assert sorted(map(tuple, (row.values() for row in found[0].to_pylist()))) == sorted(
        [(f"{name}a.jsonl", 3) for name in names] + [(f"{name}deeper/", 0) for name in names])


def test_json_posts_parse_each_line_once(spark, scratch):
    os.makedirs(os.path.join(scratch, "once"))
    with open(os.path.join(scratch, "once", "a.jsonl"), "w") as out:
        out.write(f"{POST}\n")
    plan = json_posts(spark, os.path.join(scratch, "once"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_manifest_file(spark, scratch):
    path = os.path.join(scratch, "manifest.txt")
    with open(path, "w", newline="") as out:
        out.write("a.tar\r\n# archives to load\n\n b.tar \na.tar\n")
    assert sorted(r[0] for r in archives.read_manifest(spark, path).collect()) == ["a.tar", "b.tar"]


def test_json_posts_with_inferred_schema(spark, scratch):
    folder = os.path.join(scratch, "inferred")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.jsonl"), "w") as out:
        out.write("\n".join([POST, NOTICE]) + "\n")
    rows = json_posts(spark, folder, infer=True).collect()
    assert [r["id"] for r in rows] == [BIG_ID, None]


def test_unreadable_store_fails_instead_of_reporting_missing_archives(spark, scratch):
    """A folder in place of the archive can be opened by no reader, and is not a missing name."""
    os.makedirs(f"{scratch}/a.tar")
    names = spark.createDataFrame([("a.tar",)], "archive string")
    with pytest.raises(Exception):
        archives.unpack_archives(names, scratch).collect()


def test_tasks_follow_the_bytes_and_not_the_number_of_archives(spark, scratch):
    _build(f"{scratch}/few-bytes")
    most = 4 * spark.sparkContext.defaultParallelism
    names = spark.createDataFrame([("a.tar",), *((f"gone-{n}.tar",) for n in range(most))], "archive string")
    unpacked = archives.unpack_archives(names, f"{scratch}/few-bytes")
    assert unpacked.rdd.getNumPartitions() == most
    assert unpacked.where("kind = 'missing_archive'").count() == most


def test_archive_lines_are_parsed_once_for_all_fields(spark):
    lines = spark.createDataFrame([("line", "a.tar", "a.tar/1", 1, POST), ("line", "a.tar", "a.tar/1", 2, CUT)],
                                  archives.UNPACKED_DDL)
    sorted_out = archives.classify_lines(lines)
    plan = sorted_out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") <= 2  # the post's fields, and what a notice deletes
    assert [(r["kind"], r["id"]) for r in sorted_out.orderBy("line_no").collect()] == [
        ("post", BIG_ID), ("quarantine", None)]
