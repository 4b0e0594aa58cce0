"""Checks that tie a finished dataset back to the reviews and the catalog it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DOMAIN_KEYWORDS
from ..functions.text import collapse_ws
from .catalog import in_domain
from .pairs import rating_text

# Claim kind -> pattern whose first group is what an answer states about its product.
CLAIM_PATTERNS: dict[str, str] = {
    "rating": r"([0-9]+\.[0-9])(?: out of 5|/5)",
    "review_count": r"across ([0-9]+) reviews",
    "quote": r"“([^”]*)”",
}

# The same for answers written with the default templates. Their quotes stand between straight
# marks, which reviews use too, so quotes are left out.
BUILD_CLAIM_PATTERNS: dict[str, str] = {
    "rating": r"([0-9]+\.[0-9]) of 5",
    "review_count": r" of 5(?: after|,) ([0-9]+) reviews",
}


def _labelled(stated: Column, claim: str) -> Column:
    return F.transform(stated, lambda s: F.struct(F.lit(claim).alias("claim"), s.alias("stated")))


def claims_expr(output: Column, patterns: dict[str, str] = CLAIM_PATTERNS) -> Column:
    """The distinct (claim, stated) pairs of one answer. Quotes are compared with clean text,
    so their white space is collapsed, and the dots that mark a cut are removed."""
    found = []
    for claim, pattern in patterns.items():
        stated = F.regexp_extract_all(output, F.lit(pattern), 1)
        if claim == "quote":
            stated = F.transform(stated, lambda q: F.regexp_replace(collapse_ws(q), r"\.\.\.\z", ""))
        found.append(_labelled(stated, claim))
    return F.array_distinct(F.filter(F.concat(*found), lambda x: x["stated"] != ""))


def audit_answers(pairs: DataFrame, clean: DataFrame, patterns: dict[str, str] = CLAIM_PATTERNS,
                  salts: int = 16) -> DataFrame:
    """One row per product and stated rating, review count or quote, with whether it holds.

    Quotes are looked up in all of the product's reviews. Those of one product are dealt to
    `salts` parts, each of which meets a copy of the product's few quotes, so that a product
    with very many reviews is not searched by one task.
    """
    claims = (pairs.where(F.col("output").isNotNull())
              .select("product_id", F.inline(claims_expr(F.col("output"), patterns)))
              .groupBy("product_id", "claim", "stated").agg(F.count(F.lit(1)).alias("pairs")))
    stats = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_reviews"),
                                            F.avg("rating").alias("avg_rating"))
    quotes = (claims.where("claim = 'quote'")
              .select("product_id", "claim", "stated", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    texts = clean.select("product_id", "clean_text",
                         F.pmod(F.hash("clean_text"), F.lit(salts)).alias("salt"))
    found = (texts.join(quotes, ["product_id", "salt"])
             .where(F.col("clean_text").contains(F.col("stated")))
             .groupBy("product_id", "claim", "stated").agg(F.count(F.lit(1)).alias("found_in")))
    claim, stated = F.col("claim"), F.col("stated")
    found_in = F.when(claim == "quote", F.coalesce("found_in", F.lit(0)))
    holds = (F.when(claim == "quote", found_in > 0)
             .when(claim == "rating", stated.try_cast("double") == rating_text(F.col("avg_rating")).try_cast("double"))
             .otherwise(stated.try_cast("long") == F.col("product_reviews")))
    return (claims.join(stats, "product_id", "left").join(found, ["product_id", "claim", "stated"], "left")
            .select("product_id", "claim", "stated", "pairs",
                    F.coalesce("product_reviews", F.lit(0)).alias("product_reviews"), found_in.alias("found_in"),
                    (F.col("product_reviews").isNotNull() & F.coalesce(holds, F.lit(False))).alias("holds")))


def explain_missing_products(reviews: DataFrame, clean: DataFrame, catalog: DataFrame,
                             min_reviews: int = 5, keywords=DOMAIN_KEYWORDS) -> DataFrame:
    """Whether each reviewed product gets pairs and, if not, the first step that loses it.

    `reviews` carry their resolved product_id and `clean` are the same reviews cleaned.
    `variant_of` names a parent product whose variant this id is: its reviews came without
    their parent id and so count under the variant.
    """
    product = F.struct(F.col("product_id").alias("id"), F.lit(True).alias("own"),
                       F.lit(None).cast("string").alias("parent"))
    variant = F.struct(F.col("asin").alias("id"), F.lit(False).alias("own"), F.col("parent_asin").alias("parent"))
    parent = F.when((F.col("parent") != "") & (F.col("parent") != F.col("id")), F.col("parent"))
    records = (reviews.select(F.inline(F.array(product, variant))).where("id <> ''")
               .groupBy(F.col("id").alias("product_id"))
               .agg(F.count_if("own").alias("records"), F.min(parent).alias("variant_of"))
               .where("records > 0"))
    usable = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("usable"))
    titled = F.coalesce(F.col("title") != "", F.lit(False))
    listings = catalog.groupBy(F.col("parent_asin").alias("product_id")).agg(
        F.max(titled).alias("titled"),
        F.max(titled & in_domain(F.col("title"), F.col("categories"), keywords)).alias("in_domain"))
    n = F.coalesce("usable", F.lit(0))
    status = (F.when(n == 0, "no_usable_review").when(F.col("titled").isNull(), "not_listed")
              .when(~F.col("titled"), "no_title").when(~F.col("in_domain"), "off_domain")
              .when(n < min_reviews, "few_reviews").otherwise("in_dataset"))
    return (records.join(usable, "product_id", "left").join(listings, "product_id", "left")
            .select("product_id", "records", n.alias("usable_reviews"), status.alias("status"), "variant_of"))
