"""Fixed input and output schemas. Every field is nullable: nothing upstream is cleaned."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("rating", T.FloatType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("images", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("helpful_vote", T.IntegerType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("main_category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("average_rating", T.FloatType()),
    T.StructField("rating_number", T.IntegerType()),
    T.StructField("features", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("images", T.StringType()),
    T.StructField("videos", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("bought_together", T.StringType()),
])

PAIR_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "instruction", "input", "output", "type", "skin_type",
        "problem", "budget", "product_id", "text")
])

PAIR_NAMES = [f.name for f in PAIR_SCHEMA.fields]
