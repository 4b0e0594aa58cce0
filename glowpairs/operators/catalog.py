"""Catalog preparation: select, parse prices, budget tiers, domain filter, one row per product.

The catalog can be as large as the review table's product count, so the join to it is
never forced to broadcast; adaptive execution broadcasts it when its measured size is
under the session threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DOMAIN_KEYWORDS
from ..functions.text import ascii_digits, contains_any

CATALOG_COLUMNS = ("product_id", "product_title", "price_raw", "store", "categories_raw",
                   "price_num", "budget_tier")


def select_catalog(catalog: DataFrame) -> DataFrame:
    """Keep listings with an id and a non-empty title; rename the five fields the build uses."""
    return (catalog
            .select(F.col("parent_asin").alias("product_id"),
                    F.col("title").alias("product_title"),
                    F.col("price").alias("price_raw"),
                    F.col("store"),
                    F.col("categories").alias("categories_raw"))
            .where(F.col("product_id").isNotNull() & F.col("product_title").isNotNull()
                   & (F.col("product_title") != "")))


def price_expr(price_raw):
    """Delete all but decimal digits and dots, read a number, round to float32; > 0 or null."""
    kept = ascii_digits(F.regexp_replace(price_raw, r"[^\p{Nd}.]", ""))
    value = kept.try_cast("double")
    return F.when(price_raw.isNotNull() & (price_raw != "") & (value > 0),
                  value.cast("float"))


def parse_prices(df: DataFrame) -> DataFrame:
    return df.withColumn("price_num", price_expr(F.col("price_raw")))


def assign_budget_tier(df: DataFrame, low: float = 15.0, high: float = 30.0) -> DataFrame:
    """low below `low`, mid from `low` to `high` inclusive, high above, unknown for null."""
    p = F.col("price_num")
    return df.withColumn(
        "budget_tier",
        F.when(p < low, "low").when(p <= high, "mid").when(p > high, "high").otherwise("unknown"))


def in_domain(title, categories, keywords=DOMAIN_KEYWORDS):
    combined = F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "),
                                F.coalesce(categories, F.lit(""))))
    return contains_any(combined, keywords)


def filter_domain(df: DataFrame, keywords=DOMAIN_KEYWORDS) -> DataFrame:
    """Keep listings whose lower-cased title + ' ' + categories contains a keyword."""
    return df.where(in_domain(F.col("product_title"), F.col("categories_raw"), keywords))


def dedup_catalog(df: DataFrame) -> DataFrame:
    """One listing per product: the smallest by title, raw price, store, categories (nulls
    last), as a partial aggregate so repeated listings combine before the shuffle."""
    carried = [c for c in df.columns if c != "product_id"]
    order = []
    for c in ("product_title", "price_raw", "store", "categories_raw"):
        if c in df.columns:
            order += [F.col(c).isNull(), F.col(c)]
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(c) for c in carried]
    return (df.groupBy("product_id").agg(F.min(F.struct(*fields)).alias("__best"))
            .select("product_id", *[F.col("__best").getField(c).alias(c) for c in carried])
            .select(*df.columns))


def clean_catalog(catalog: DataFrame, low: float = 15.0, high: float = 30.0,
                  keywords=DOMAIN_KEYWORDS) -> DataFrame:
    """select -> prices -> tiers -> domain filter -> one listing per product."""
    df = assign_budget_tier(parse_prices(select_catalog(catalog)), low, high)
    return dedup_catalog(filter_domain(df, keywords))


def placeholder_catalog(reviews: DataFrame) -> DataFrame:
    """Listing columns for reviews when no catalog can be loaded: nothing is dropped."""
    return reviews.withColumns({
        "product_title": F.lit("Unknown Product"),
        "price_raw": F.lit(None).cast("string"),
        "price_num": F.lit(None).cast("float"),
        "budget_tier": F.lit("unknown"),
        "store": F.lit(None).cast("string"),
    })


LISTING_COLUMNS = ("product_title", "price_raw", "price_num", "budget_tier", "store")


def join_catalog(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner equi-join of reviews to one listing per product on exact product_id."""
    return reviews.join(catalog.select("product_id", *LISTING_COLUMNS), "product_id", "inner")


# DuckDB SQL of the clean catalog, an independent check of `clean_catalog`. Full-width
# digits are the only non-ASCII digits in the catalog tables.
_KW_SQL = " or ".join(
    f"contains(lower(coalesce(title, '') || ' ' || coalesce(categories, '')), '{k}')"
    for k in DOMAIN_KEYWORDS)

SELECT_CATALOG_SQL = """
select parent_asin as product_id, title as product_title, price as price_raw, store,
       categories as categories_raw
from product_meta where parent_asin is not null and title is not null and title <> ''
"""

PRICE_SQL = ("case when price_raw is not null and price_raw <> '' and "
             "try_cast(translate(regexp_replace(price_raw, '[^0-9０-９.]', '', 'g'), "
             "'０１２３４５６７８９', '0123456789') as double) > 0 then "
             "cast(try_cast(translate(regexp_replace(price_raw, '[^0-9０-９.]', '', 'g'), "
             "'０１２３４５６７８９', '0123456789') as double) as float) end")

TIER_SQL = ("case when price_num < 15 then 'low' when price_num <= 30 then 'mid' "
            "when price_num > 30 then 'high' else 'unknown' end")

CLEAN_CATALOG_SQL = f"""
with s as (
  select parent_asin as product_id, title as product_title, price as price_raw, store,
         categories as categories_raw
  from product_meta
  where parent_asin is not null and title is not null and title <> '' and ({_KW_SQL})
), p as (select *, {PRICE_SQL} as price_num from s),
t as (select *, {TIER_SQL} as budget_tier from p),
d as (
  select *, row_number() over (partition by product_id order by product_title asc nulls last,
      price_raw asc nulls last, store asc nulls last, categories_raw asc nulls last) as rn
  from t
)
select product_id, product_title, price_raw, store, categories_raw, price_num, budget_tier
from d where rn = 1
"""

PARSE_PRICES_SQL = f"""
select product_id, price_raw, {PRICE_SQL} as price_num from ({SELECT_CATALOG_SQL})
"""

ASSIGN_BUDGET_TIER_SQL = f"""
select product_id, price_num, {TIER_SQL} as budget_tier from ({PARSE_PRICES_SQL})
"""

FILTER_DOMAIN_SQL = f"""
with s as ({SELECT_CATALOG_SQL}),
p as (select *, {PRICE_SQL} as price_num from s),
t as (select *, {TIER_SQL} as budget_tier from p)
select product_id, product_title, price_raw, store, categories_raw, price_num, budget_tier
from t where {_KW_SQL.replace('coalesce(title,', 'coalesce(product_title,').replace(
    'coalesce(categories,', 'coalesce(categories_raw,')}
"""

DEDUP_CATALOG_SQL = CLEAN_CATALOG_SQL

JOIN_CATALOG_SQL_TEMPLATE = """
with r as ({reviews}), c as ({catalog})
select r.product_id, r.clean_text, r.rating, r.helpful_vote, r.verified_purchase,
       c.product_title, c.price_raw, c.price_num, c.budget_tier, c.store
from r join c on r.product_id = c.product_id
"""
