"""How products fare over time: when their ratings changed level, and how many people review them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .reviews import resolve_product_id

DAY_MS = 86_400_000
#: Two to the power of this is the number of registers of a reviewer sketch: 1.2 % standard error.
SKETCH_SIZE = 13


def _with_product(reviews: DataFrame) -> DataFrame:
    return resolve_product_id(reviews).where(F.col("product_id") != "")


def _date(timestamp: str) -> Column:
    """UTC date of a time in milliseconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.col(timestamp) / DAY_MS).cast("int"))


def find_rating_shifts(reviews: DataFrame, min_side: int = 5) -> DataFrame:
    """The day on which each product's ratings changed level most, with the means before and after.

    A day divides a product's ratings into n1 earlier ones and n2 from that day on, with the means
    m1 and m2. Its strength is n1 n2 / (n1 + n2) (m1 - m2)² over the variance of all the ratings;
    only days with at least `min_side` ratings on both sides count, and the first of equally strong
    ones wins. Ratings delivered again count once; those without a product, time or rating from 1
    to 5 are left out.

    Ratings are added up per day first, so the running sums see one row per product and day however
    many ratings there are. Returns `product_id, ratings, shift_day, mean_before, mean_after,
    strength`; products that were always rated the same have no row.
    """
    given = (_with_product(reviews).where(F.col("timestamp").isNotNull() & F.col("rating").between(1, 5))
             .select("product_id", "user_id", "timestamp", F.col("rating").cast("double").alias("rating")).distinct())
    daily = given.groupBy("product_id", _date("timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("sum"), F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        F.min("rating").alias("low"), F.max("rating").alias("high"))
    product = Window.partitionBy("product_id")
    before = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.select(
        "product_id", "day", F.sum("n").over(before).alias("n1"), F.sum("sum").over(before).alias("s1"),
        F.sum("n").over(product).alias("n"), F.sum("sum").over(product).alias("s"),
        F.sum("squares").over(product).alias("squares"),
        (F.min("low").over(product) < F.max("high").over(product)).alias("varied"))
    n2, mean = F.col("n") - F.col("n1"), F.col("s") / F.col("n")
    days = (days.where(F.col("varied") & (F.col("n1") >= min_side) & (n2 >= min_side))
            .withColumns({"m1": F.col("s1") / F.col("n1"), "m2": (F.col("s") - F.col("s1")) / n2}))
    variance = F.col("squares") / F.col("n") - mean * mean
    strength = F.col("n1") * n2 / F.col("n") * F.pow(F.col("m1") - F.col("m2"), 2) / variance
    best = F.max(F.struct(strength.alias("strength"), (-F.unix_date("day")).alias("earliest"), "day", "n", "m1", "m2")).alias("b")
    return days.groupBy("product_id").agg(best).select(
        "product_id", F.col("b.n").alias("ratings"), F.col("b.day").alias("shift_day"), F.col("b.m1").alias("mean_before"),
        F.col("b.m2").alias("mean_after"), "b.strength")


def monthly_reviewers(reviews: DataFrame) -> DataFrame:
    """`product_id, month, reviewers`: a sketch of the people who reviewed a product in a month.

    Sketches of any months and products can be merged (`hll_union_agg`) and give the number of
    different people in all of them, so later questions don't need the reviews again. Reviews
    without a product, person or time are left out.
    """
    given = _with_product(reviews).where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return given.groupBy("product_id", F.trunc(_date("timestamp"), "month").alias("month")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("reviewers"))


def all_products(monthly: DataFrame) -> DataFrame:
    """The monthly sketches, and a row with a null product per month for all products together."""
    total = monthly.groupBy("month").agg(F.hll_union_agg("reviewers").alias("reviewers"))
    return monthly.unionByName(total.withColumn("product_id", F.lit(None).cast("string")))


def count_reviewers(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Estimated number of different people who reviewed each product in the `months` that end with
    each month that has a review, from the sketches of `monthly_reviewers` alone."""
    number = F.year("month") * 12 + F.month("month")
    period = Window.partitionBy("product_id").orderBy(number).rangeBetween(1 - months, 0)
    merged = F.hll_union_agg("reviewers").over(period)
    return monthly.select("product_id", "month", F.hll_sketch_estimate(merged).alias("reviewers"))
