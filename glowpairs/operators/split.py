"""Product-level train/val/test assignment.

A product's split is a pure function of its id and the seed: MD5 of '{seed}:{product_id}'
mod 10,000 compared with the cumulative weights. It does not depend on partitioning,
order, run or the other products, so selecting a split is a filter (no join, no shuffle),
a product keeps its split when data is added, and a restarted build agrees with the
first attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SPLITS
from ..functions.hashing import md5_mod
from ..schemas import PAIR_NAMES

BUCKETS = 10_000


def split_bucket(product_id: Column, seed: int = 42) -> Column:
    return md5_mod(F.concat(F.lit(f"{seed}:"), product_id), BUCKETS)


def split_expr(product_id: Column, weights=(0.8, 0.1, 0.1), seed: int = 42,
               names: tuple[str, ...] = SPLITS) -> Column:
    total = float(sum(weights))
    b = split_bucket(product_id, seed)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w
        edges.append(int(round(acc / total * BUCKETS)))
    expr = None
    for name, edge in zip(names, edges):
        expr = F.when(b < edge, name) if expr is None else expr.when(b < edge, name)
    return F.when(product_id.isNotNull(), expr.otherwise(names[-1]))


def split_by_product(pairs: DataFrame, weights=(0.8, 0.1, 0.1), seed: int = 42) -> DataFrame:
    """One row per distinct non-null product_id with its split."""
    ids = pairs.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return ids.withColumn("split", split_expr(F.col("product_id"), weights, seed))


def assign_splits(pairs: DataFrame, weights=(0.8, 0.1, 0.1), seed: int = 42) -> DataFrame:
    return pairs.withColumn("split", split_expr(F.col("product_id"), weights, seed))


def select_split(pairs: DataFrame, split: str, assignment: DataFrame | None = None,
                 weights=(0.8, 0.1, 0.1), seed: int = 42) -> DataFrame:
    """Pairs whose product is assigned `split`, with the nine pair columns and split.

    A supplied assignment table is applied with a left-semi join; without one the
    assignment rule is evaluated inline.
    """
    cols = [c for c in PAIR_NAMES if c in pairs.columns]
    if assignment is not None:
        ids = assignment.where(F.col("split") == split).select("product_id")
        kept = pairs.join(ids, "product_id", "left_semi")
    else:
        kept = pairs.where(split_expr(F.col("product_id"), weights, seed) == split)
    return kept.select(*cols, F.lit(split).alias("split"))


def distinct_products(pairs: DataFrame) -> DataFrame:
    """Distinct non-null product ids with their number of pairs."""
    return (pairs.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("pair_count")))
