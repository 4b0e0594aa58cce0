"""Values that reviews lack, worked out from other reviews: product ids and ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_word_count, strip_ws
from ..plans.storage import materialize, scratch_path
from .reviews import USABLE_REVIEWS_SQL, WS_RE2, clean_review_text, resolve_product_id


def restore_product_ids(reviews: DataFrame) -> DataFrame:
    """Reviews with a repaired `parent_asin`, so that a build finds their product.

    The parent id loses white space around it. Where nothing is left, the review gets the parent id
    that most reviews of the same variant have (the smallest of equally frequent ones), or else the
    variant's own id. Reviews without any id are left out. `given_id` is the product id that the
    review had before.
    """
    parent = strip_ws("parent_asin")
    named = resolve_product_id(reviews).withColumnRenamed("product_id", "given_id").withColumn(
        "parent_asin", F.when(parent != "", parent))
    votes = named.where("parent_asin is not null and asin is not null").groupBy("asin", "parent_asin").count()
    usual = votes.groupBy("asin").agg(F.min(F.struct(-F.col("count"), "parent_asin")).alias("usual"))
    # Only reviews without a parent id meet the votes.
    orphans = named.where("parent_asin is null").join(usual, "asin", "left").withColumn(
        "parent_asin", F.coalesce("usual.parent_asin", "asin")).where("parent_asin <> ''")
    return named.where("parent_asin is not null").unionByName(orphans.select(named.columns))


def restored_id_report(restored: DataFrame, min_words: int = 20) -> DataFrame:
    """What `restore_product_ids` changes, per product: `product_id, records, restored` (reviews that
    had another id), and the different usable texts with the new ids and with the given ones
    (`usable_reviews, usable_before`)."""
    clean = clean_review_text(restored)
    digest = F.when(normalized_word_count("clean_text") >= min_words, F.md5("clean_text"))
    moved = ~F.col("given_id").eqNullSafe(F.col("parent_asin"))
    now = F.struct(F.col("parent_asin").alias("product_id"), F.lit(1).alias("records"), moved.cast("int").alias("restored"),
                   F.lit(True).alias("now"), (~moved).alias("before"))
    then = F.struct(F.col("given_id").alias("product_id"), F.lit(0).alias("records"), F.lit(0).alias("restored"),
                    F.lit(False).alias("now"), F.lit(True).alias("before"))
    texts = (clean.select(digest.alias("digest"), F.explode(F.when(moved, F.array(now, then)).otherwise(F.array(now))).alias("r"))
             .select("digest", "r.*").groupBy("product_id", "digest")
             .agg(F.sum("records").alias("records"), F.sum("restored").alias("restored"), F.max("now").alias("now"),
                  F.max("before").alias("before")))
    usable = F.col("digest").isNotNull()
    return texts.groupBy("product_id").agg(
        F.sum("records").alias("records"), F.sum("restored").alias("restored"),
        F.count_if(usable & F.col("now")).alias("usable_reviews"),
        F.count_if(usable & F.col("before")).alias("usable_before")).where("records > 0")


RESTORED_ID_REPORT_SQL = f"""
with r as (
  select *, nullif(regexp_replace(parent_asin, '^{WS_RE2}+|{WS_RE2}+$', '', 'g'), '') as parent,
         case when parent_asin <> '' then parent_asin else asin end as given_id
  from reviews
), v as (
  select asin, parent, row_number() over (partition by asin order by count(*) desc, parent) as place
  from r where parent is not null and asin is not null group by asin, parent
), f as (
  select r.* exclude (parent_asin, asin), coalesce(r.parent, v.parent, r.asin) as parent_asin, r.asin
  from r left join v on v.asin = r.asin and v.place = 1
), n as (
  select parent_asin as product_id, count(*) as records, count_if(given_id is distinct from parent_asin) as restored
  from f where parent_asin <> '' group by 1
), u as (select product_id, count(distinct clean_text) as texts from ({USABLE_REVIEWS_SQL.replace("from reviews", "from f")}) group by 1),
b as (select product_id, count(distinct clean_text) as texts from ({USABLE_REVIEWS_SQL}) group by 1)
select n.*, coalesce(u.texts, 0) as usable_reviews, coalesce(b.texts, 0) as usable_before
from n left join u using (product_id) left join b using (product_id)
"""


def predict_ratings(usable: DataFrame, folds: int = 3, features: int = 1 << 15) -> DataFrame:
    """The rating that each review's text suggests, for reviews that came without one.

    `usable` has a row per delivered review; deliveries of one text for a product are one review, and
    its `rating` is the mean of their ratings from 1 to 5, null if there are none. A linear model of
    the words and word pairs is trained per fold, on the texts of the other folds, so that no text is
    judged by a model that knew its rating. Folds go by text: equal texts get equal predictions.

    Returns `product_id, clean_text, rating, predicted_rating`, predictions rounded to 0.01 within
    1 to 5. If no other fold has a rating, the prediction is 3.
    """
    rated = F.when(F.col("rating").between(1, 5), F.col("rating").cast("double"))
    reviews = usable.groupBy("product_id", F.md5("clean_text").alias("digest")).agg(
        F.first("clean_text").alias("clean_text"), F.avg(rated).alias("rating"))
    reviews = materialize(reviews.withColumn("fold", F.pmod(F.xxhash64("digest"), F.lit(folds)).cast("int")),
                          scratch_path(usable.sparkSession, "rated-texts"))
    words = RegexTokenizer(inputCol="clean_text", outputCol="words", pattern=r"[^\p{L}\p{N}']+").transform(reviews)
    pairs = F.transform("words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))
    counts = HashingTF(inputCol="terms", outputCol="counts", numFeatures=features, binary=True).transform(
        words.withColumn("terms", F.concat("words", pairs)))
    # Written once, as each fold's training and predictions read the features several times.
    texts = materialize(Normalizer(inputCol="counts", outputCol="features").transform(counts).select(
        *reviews.columns, "features"), scratch_path(usable.sparkSession, "rated-features"))
    learner = LinearRegression(labelCol="rating", predictionCol="predicted_rating", regParam=0.001, maxIter=30,
                               standardization=False, solver="l-bfgs")
    rated_folds = {r.fold for r in reviews.where("rating is not null").select("fold").distinct().collect()}

    def judged(fold: int) -> DataFrame:
        own = texts.where(F.col("fold") == fold)
        if rated_folds <= {fold}:
            return own.withColumn("predicted_rating", F.lit(3.0))
        return learner.fit(texts.where((F.col("fold") != fold) & F.col("rating").isNotNull())).transform(own)

    predicted = F.round(F.greatest(F.lit(1.0), F.least(F.lit(5.0), "predicted_rating")), 2)
    return reduce(DataFrame.unionByName, map(judged, range(folds))).select(
        "product_id", "clean_text", "rating", predicted.alias("predicted_rating"))
