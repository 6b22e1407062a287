"""Which keywords are used together in the same posts, and how often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.operators.posts import clean_posts


def _pairs(keywords: Column) -> Column:
    """All ``(keyword_a, keyword_b)`` of one post's sorted keywords."""
    return F.flatten(F.transform(keywords, lambda a, i: F.transform(
        F.slice(keywords, i + 2, F.size(keywords)),
        lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")))))


def related_keywords(tweets: DataFrame, lang: str = "en") -> DataFrame:
    """Posts per pair of different keywords, and per keyword of the pair.

    A post is one ``id``: copies of it that carry other hashtags add theirs, but
    only keywords that one copy holds together make a pair.  Copies are collapsed
    before the first shuffle, so a post that was delivered very often is no burden;
    pairs are formed within a post, whose hashtags are few.
    """
    keywords = F.array_sort(F.array_distinct(F.filter(
        F.transform("hashtags", lambda t: t["text"]), lambda text: text.isNotNull())))
    copies = (clean_posts(tweets, lang).select("id", keywords.alias("keywords"))
              .groupBy("id").agg(F.collect_set("keywords").alias("copies")))
    uses = (copies.select(F.explode(F.array_distinct(F.flatten("copies"))).alias("keyword"))
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("posts")))
    pairs = (copies.select(F.explode(F.array_distinct(F.flatten(F.transform("copies", _pairs)))).alias("pair"))
             .groupBy("pair.keyword_a", "pair.keyword_b").agg(F.count(F.lit(1)).alias("posts")))
    for side in ("a", "b"):
        pairs = pairs.join(uses.select(F.col("keyword").alias(f"keyword_{side}"),
                                       F.col("posts").alias(f"posts_{side}")), f"keyword_{side}")
    return pairs.select("keyword_a", "keyword_b", "posts", "posts_a", "posts_b")
