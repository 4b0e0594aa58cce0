"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of `links(a long, b long)`.

    Alternates two steps until nothing changes: every node hands the smallest node of its
    neighbourhood to its larger neighbours, then to its smaller ones. That takes a number of
    passes that grows with the logarithm of the longest chain, and each pass joins a node
    with one minimum, so a node with very many links is a skewed join that adaptive execution
    splits, not a group held in memory. Self-links and repeated links are ignored.

    Returns `node, component_id`, one row per node that has a link to another node.
    """
    spark = links.sparkSession
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = materialize(pairs.where("a > b").distinct(), scratch_path(spark, "links"))
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        step = small.where("a > b").union(low.select("a", F.col("low").alias("b"))).distinct()
        pairs = materialize(step, scratch_path(spark, "links"))
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
            .union(pairs.select("b", "b").distinct()))
