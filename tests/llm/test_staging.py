"""What stays behind when rows are written for later steps."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from hashpulse.llm.staging import staged


def test_staged_rows_leave_no_shuffled_data(spark):
    def on_disk() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}
    before = on_disk()
    rows = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    for _ in range(50):
        if not on_disk() - before:
            break
        time.sleep(0.1)
    assert not on_disk() - before and rows.count() == 7
