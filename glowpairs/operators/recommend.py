"""Answers to shopper questions: the products most praised by reviewers of the same kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CONCERN_LEXICON, SKIN_LEXICON
from .profile import positive
from .tagging import tag_concern, tag_reviews, tag_skin_types


def praised_products(usable: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """The k listed products with the most supporting reviews per skin type and concern.

    A null skin type or concern stands for any. A text delivered more than once for a product
    counts once, and counts if any of its deliveries is positive. The result has at most k
    rows per combination of lexicon labels, however many reviews there are.
    """
    praise = usable.where(positive()).select("product_id", "clean_text").distinct()
    anything = F.array(F.lit(None).cast("string"))
    skin = F.concat(anything, F.coalesce("skin_types", F.array().cast("array<string>")))
    concern = F.when(F.col("concern").isNull(), anything).otherwise(F.concat(anything, F.array("concern")))
    support = (tag_reviews(praise).select("product_id", skin.alias("skins"), concern.alias("concerns"))
               .select("product_id", F.explode("skins").alias("skin_type"), "concerns")
               .select("product_id", "skin_type", F.explode("concerns").alias("concern"))
               .groupBy("product_id", "skin_type", "concern").agg(F.count(F.lit(1)).alias("support")))
    best = Window.partitionBy("skin_type", "concern").orderBy(F.col("support").desc(), "product_id")
    return (support.join(catalog.select("product_id", "product_title"), "product_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def recommend_products(questions: DataFrame, usable: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Up to k products per question, for the skin type it states or mentions and its concern."""
    asked = tag_concern(tag_skin_types(questions, SKIN_LEXICON, "question"), CONCERN_LEXICON, "question").select(
        "question_id", F.coalesce("skin_type", F.get("skin_types", F.lit(0))).alias("skin_type"), "concern")
    best = praised_products(usable, catalog, k).select(
        F.col("skin_type").alias("s"), F.col("concern").alias("c"), "rank", "product_id", "product_title", "support")
    # at most k rows per combination of lexicon labels
    return (asked.join(F.broadcast(best), F.col("skin_type").eqNullSafe(F.col("s"))
                       & F.col("concern").eqNullSafe(F.col("c")))
            .select("question_id", F.col("rank").cast("int"), "skin_type", "concern", "product_id",
                    "product_title", "support"))
