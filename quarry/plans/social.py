"""Social graph reports: friend feeds and relationship status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group


def friend_feed(posts: DataFrame, edges: DataFrame, readers: DataFrame, k: int = 10) -> DataFrame:
    """For every reader, the newest ``k`` posts by the reader and the reader's friends.

    Each author can contribute at most ``k`` posts to any feed, so authors are
    cut to their own top ``k`` first; only those rows fan out along the edges,
    which bounds the join by ``k`` times the edge count.
    """
    order = [F.col("ts").desc(), F.col("post_id").desc()]
    recent = top_k_per_group(posts.select("post_id", "author_id", "ts"), ["author_id"], order, k, "_r").drop("_r")
    follows = (edges.select(F.col("src").alias("reader_id"), F.col("dst").alias("author_id"))
               .join(readers.select("reader_id"), "reader_id", "left_semi")
               .unionByName(readers.select("reader_id", F.col("reader_id").alias("author_id")))
               .distinct())
    candidates = follows.join(recent, "author_id")
    feed = top_k_per_group(candidates, ["reader_id"], order, k, "rank")
    return feed.select("reader_id", F.col("rank").cast("int"), "post_id", "author_id", "ts")


def relationship_status(pairs: DataFrame, edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Per (viewer, profile): friends?, the profile's friend count, and request direction.

    An incoming request (profile asked viewer) outranks an outgoing one;
    friends show ``none``.
    """
    degree = edges.groupBy(F.col("src").alias("profile_id")).agg(F.count(F.lit(1)).alias("friend_count"))
    fr = edges.select(F.col("src").alias("viewer_id"), F.col("dst").alias("profile_id"), F.lit(True).alias("_f"))
    incoming = requests.select(F.col("to_user").alias("viewer_id"), F.col("from_user").alias("profile_id"),
                               F.lit(True).alias("_in"))
    outgoing = requests.select(F.col("from_user").alias("viewer_id"), F.col("to_user").alias("profile_id"),
                               F.lit(True).alias("_out"))
    keys = ["viewer_id", "profile_id"]
    df = (pairs.select(*keys).join(fr, keys, "left").join(incoming, keys, "left").join(outgoing, keys, "left")
          .join(degree, "profile_id", "left"))
    is_friend = F.coalesce("_f", F.lit(False))
    status = (F.when(is_friend, "none").when(F.col("_in"), "incoming").when(F.col("_out"), "outgoing")
              .otherwise("none"))
    return df.select("viewer_id", "profile_id", is_friend.alias("is_friend"),
                     F.coalesce("friend_count", F.lit(0)).cast("long").alias("friend_count"),
                     status.alias("request_status"))
