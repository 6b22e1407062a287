"""The main load from end to end: daily archives to the three stored tiers.

    python -m hashpulse.plans.archive_load MANIFEST ARCHIVES INGESTED TIERS --as-of "2022-11-30 00:00"

loads the archives that the text file ``MANIFEST`` names, one on each line, from the
folder ``ARCHIVES``.  See :func:`load_archives` for the rest.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashpulse import settings
from hashpulse.functions.time import ntz_literal, utc_literal
from hashpulse.operators.posts import distinct_posts
from hashpulse.plans.tiers import TierLayout, load_tiers, write_posts
from hashpulse.sources.archives import ingest, read_ingested, read_manifest


def load_archives(archives: DataFrame, root: str, ingested: str, layout: TierLayout,
                  as_of: Column, written_at: Column, keep_posts: bool = False) -> None:
    """Load the named ``archives`` under ``root`` into the tiers, each as one run.

    Their parsed rows are stored in the new folder ``ingested``: posts, lines that
    are no JSON objects, names without an archive and damaged members, each kind
    apart (see :func:`hashpulse.sources.archives.read_ingested`).  A store that
    cannot be read fails the load before any tier changes.  Posts with unreadable
    times are set aside in the tiers' quarantine.  Loading an archive again
    replaces its run.  With ``keep_posts`` the counted posts are stored as well, which
    :func:`hashpulse.plans.withdrawal.withdraw_posts` needs.
    """
    ingest(archives, root, ingested)
    posts = read_ingested(archives.sparkSession, ingested, "post").select(
        "archive", "id", "created_at", "lang", F.struct("hashtags").alias("entities"))
    if keep_posts:
        write_posts(distinct_posts(posts.withColumn("batch_id", F.col("archive")), keep=("batch_id",)), layout.posts)
    load_tiers(posts, layout, as_of, written_at, run=F.col("archive"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hashpulse.plans.archive_load", description=__doc__.splitlines()[0])
    parser.add_argument("manifest", help="text file with one archive name on each line")
    parser.add_argument("archives", help="folder that holds the archives")
    parser.add_argument("ingested", help="new folder for the parsed posts and what was set aside")
    parser.add_argument("tiers", help="folder of the three tiers")
    parser.add_argument("--as-of", required=True, help="end of the week and day tiers, as yyyy-MM-dd HH:mm in UTC")
    parser.add_argument("--keep-posts", action="store_true", help="store the counted posts, so that they can be withdrawn")
    parser.add_argument("--cluster", action="store_true", help="start the session with large-cluster settings")
    args = parser.parse_args(argv)
    name = "hashpulse-archive-load"
    spark = (settings.builder(name) if args.cluster else SparkSession.builder.appName(name)).getOrCreate()
    load_archives(read_manifest(spark, args.manifest), args.archives, args.ingested, TierLayout(args.tiers),
                  ntz_literal(args.as_of), utc_literal(args.as_of), keep_posts=args.keep_posts)


if __name__ == "__main__":
    main()
