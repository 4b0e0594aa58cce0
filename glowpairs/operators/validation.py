"""Checks a pair dataset must pass before training, as one small table of violation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BUDGET_TIERS, PAIR_TYPES, SKIN_LEXICON, SPLITS

CHECKS = ("product_one_split", "known_split", "known_type", "known_skin_type", "known_budget",
          "instruction_present", "output_present", "no_none_skin", "one_per_type")


def validate_dataset(pairs: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows, products or (product, type)
    groups, computed in three aggregations (rows, products, product-type groups)."""
    skins = [label for label, _ in SKIN_LEXICON]
    ins, out = F.col("instruction"), F.col("output")
    row_checks = pairs.agg(
        F.count_if(~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False))).alias("known_split"),
        F.count_if(~F.coalesce(F.col("type").isin(*PAIR_TYPES), F.lit(False))).alias("known_type"),
        F.count_if(F.col("skin_type").isNotNull() & ~F.col("skin_type").isin(*skins))
        .alias("known_skin_type"),
        F.count_if(~F.coalesce(F.col("budget").isin(*BUDGET_TIERS), F.lit(False))).alias("known_budget"),
        F.count_if(ins.isNull() | (ins == "")).alias("instruction_present"),
        F.count_if(out.isNotNull() & (out.contains("None skin") | out.contains("Noneskin")))
        .alias("no_none_skin"),
        F.count_if(out.isNull() | (out == "")).alias("output_present"),
    )
    products = (pairs.groupBy("product_id").agg(F.count_distinct("split").alias("n"))
                .agg(F.count_if(F.col("n") > 1).alias("product_one_split")))
    groups = (pairs.groupBy("product_id", "type").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.count_if(F.col("n") > 1).alias("one_per_type")))
    row_names = [c for c in CHECKS if c in row_checks.columns]
    stacked = (row_checks.select(*[F.col(c).cast("long") for c in row_names])
               .unpivot([], row_names, "check", "violations")
               .unionByName(products.select(F.lit("product_one_split").alias("check"),
                                            F.col("product_one_split").cast("long").alias("violations")))
               .unionByName(groups.select(F.lit("one_per_type").alias("check"),
                                          F.col("one_per_type").cast("long").alias("violations"))))
    return stacked.withColumn("passed", F.col("violations") == 0)
