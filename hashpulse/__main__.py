"""Run one catalog job and store its result.

    spark-submit --py-files hashpulse.zip -m hashpulse JOB TABLES_DIR OUTPUT [--cluster]

or ``python -m hashpulse ...`` with PySpark installed.  The result is
written as Parquet to ``OUTPUT``, which must not exist yet; ``--cluster``
starts the session with :func:`hashpulse.settings.builder` (large-cluster
settings).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from hashpulse import settings
from hashpulse.plans import catalog


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hashpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--cluster", action="store_true")
    args = parser.parse_args(argv)
    if args.cluster:
        spark = settings.builder(f"hashpulse-{args.job}").getOrCreate()
    else:
        spark = SparkSession.builder.appName(f"hashpulse-{args.job}").getOrCreate()
    jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
