"""What reviewers tell beyond one product's mean: what they like instead, and whom a product suits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import SKIN_LEXICON
from .pairs import band_expr, rating_text
from .reviews import resolve_product_id
from .tagging import tag_skin_types


def find_alternatives(reviews: DataFrame, disliked: float = 2.0, praised: float = 4.0) -> DataFrame:
    """What people who disliked a product praised next.

    A rating of at most `disliked` leads to the same person's next rating of at least `praised` for
    another product, or to all such products if several were praised at that moment. Ratings
    delivered again count once; those without a product, person, time or rating from 1 to 5 are
    left out.

    Returns `product_id, alternative_id, switchers, disliked_by`: how many people went from one to
    the other, and how many disliked the product at all.
    """
    given = (resolve_product_id(reviews)
             .where((F.col("product_id") != "") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
                    & F.col("rating").between(1, 5) & ((F.col("rating") <= disliked) | (F.col("rating") >= praised)))
             .select("user_id", "product_id", "timestamp", (F.col("rating") >= praised).alias("praise")).distinct())

    # Seen from the latest rating back, each praise knows the first later one of another product.
    back = Window.partitionBy("user_id", "praise").orderBy(F.desc("timestamp"), F.desc("product_id"))
    later = F.lag(F.struct("product_id", "timestamp")).over(back)
    given = given.withColumn("later", later).withColumn("other", F.last(
        F.when(F.col("later.product_id") != F.col("product_id"), F.col("later.timestamp")), True).over(
            back.rowsBetween(Window.unboundedPreceding, 0)))
    after = Window.partitionBy("user_id").orderBy(-F.col("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    following = F.min(F.when(F.col("praise"), F.struct("timestamp", "product_id", "other"))).over(after)
    dislikes = given.withColumn("next", following).where(~F.col("praise")).select(
        "user_id", "product_id", F.when(F.col("next.product_id") != F.col("product_id"), F.col("next.timestamp"))
        .otherwise(F.col("next.other")).alias("timestamp"))

    praises = given.where("praise").select("user_id", "timestamp", F.col("product_id").alias("alternative_id"))
    switches = (dislikes.where("timestamp is not null").join(praises, ["user_id", "timestamp"])
                .where("product_id <> alternative_id").select("product_id", "alternative_id", "user_id").distinct()
                .groupBy("product_id", "alternative_id").agg(F.count("*").alias("switchers")))
    people = dislikes.select("product_id", "user_id").distinct().groupBy("product_id").agg(F.count("*").alias("disliked_by"))
    return switches.join(people, "product_id").select("product_id", "alternative_id", "switchers", "disliked_by")


FIND_ALTERNATIVES_SQL = """
with r as (
  select distinct case when parent_asin <> '' then parent_asin else asin end as product_id, user_id, "timestamp" as t, rating
  from reviews where user_id is not null and "timestamp" is not null and rating between 1 and 5
), d as (select * from r where rating <= 2 and product_id <> ''), p as (select * from r where rating >= 4 and product_id <> ''),
n as (
  select d.user_id, d.product_id, d.t, min(p.t) as next_t
  from d join p on p.user_id = d.user_id and p.t > d.t and p.product_id <> d.product_id group by all
)
select n.product_id, p.product_id as alternative_id, count(distinct n.user_id) as switchers,
       any_value(b.people) as disliked_by
from n join p on p.user_id = n.user_id and p.t = n.next_t and p.product_id <> n.product_id
join (select product_id, count(distinct user_id) as people from d group by product_id) b on b.product_id = n.product_id
group by n.product_id, p.product_id
"""


def rate_by_skin_type(usable: DataFrame, catalog: DataFrame, lexicon=SKIN_LEXICON, default_rating: float = 3.0) -> DataFrame:
    """Whether a listed product suits each skin type that its reviewers mention.

    `usable` has a row per delivered review. Deliveries of one text for a product are one review with
    their mean rating, or `default_rating` if none has one. A review that mentions two skin types
    counts for both.

    Returns `product_id, skin_type, reviews, avg_rating`, the same of the product's reviews that don't
    mention the type (`other_reviews, other_avg_rating`), and the `verdict` that answers give.
    """
    # Tags are read before the shuffle, so that texts stay where they are.
    tagged = tag_skin_types(usable, lexicon).select("product_id", F.md5("clean_text").alias("digest"), "skin_types", "rating")
    reviews = tagged.groupBy("product_id", "digest").agg(
        F.coalesce(F.avg("rating"), F.lit(default_rating)).alias("rating"), F.first("skin_types").alias("skin_types"))
    labels = F.concat(F.array(F.lit("")), F.coalesce("skin_types", F.array().cast("array<string>")))
    counts = (reviews.select("product_id", "rating", F.explode(labels).alias("skin_type"))
              .groupBy("product_id", "skin_type").agg(F.count("*").alias("reviews"), F.sum("rating").alias("sum")))
    product = Window.partitionBy("product_id")  # a row per label
    every = lambda c: F.max(F.when(F.col("skin_type") == "", F.col(c))).over(product)
    counts = (counts.withColumns({"other_reviews": every("reviews") - F.col("reviews"), "other_sum": every("sum") - F.col("sum")})
              .where("skin_type <> ''").withColumn("avg_rating", F.col("sum") / F.col("reviews")))
    other = F.when(F.col("other_reviews") > 0, F.col("other_sum") / F.col("other_reviews"))
    return counts.join(catalog.select("product_id"), "product_id", "left_semi").select(
        "product_id", "skin_type", "reviews", "avg_rating", "other_reviews", other.alias("other_avg_rating"),
        band_expr(rating_text(F.col("avg_rating"), default_rating).cast("double")).alias("verdict"))
