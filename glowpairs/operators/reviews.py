"""Review cleaning: product id, clean text, usable rows, minimum length, dedup, defaults.

Deduplication keeps one review per (product_id, clean_text). The survivor is fixed, not
arbitrary: most helpful votes, then highest rating, then verified, then user and time,
each with nulls last. It is computed with `max(struct(...))`, an aggregate with a
map-side partial step, so a text delivered thousands of times is combined on every
mapper before the shuffle and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import clean_text, clean_text_and_phrases
from ..functions.layout import spread, with_columns_once
from ..functions.phrases import found_name
from ..functions.text import normalized_word_count, word_count
from .selection import first_by_hash, first_by_order

REVIEW_KEY = ("product_id", "clean_text")


def resolve_product_id(reviews: DataFrame) -> DataFrame:
    """product_id = parent_asin unless null or '', else asin; no trimming."""
    pa = F.col("parent_asin")
    return reviews.withColumn(
        "product_id", F.when(pa.isNotNull() & (pa != ""), pa).otherwise(F.col("asin")))


def clean_text_expr(text: Column) -> Column:
    """Clean text as one expression, null where nothing is left."""
    return clean_text(text)


def clean_review_text(df: DataFrame, col: str = "text", groups: tuple[tuple[str, ...], ...] = ()) -> DataFrame:
    """Add `clean_text`, null where nothing is left, and with `groups` of phrases a column
    (`found_name`) that tells which of them the text holds."""
    if groups:
        both = clean_text_and_phrases(F.col(col), groups)
        return with_columns_once(df, {"clean_text": both["clean_text"], found_name(groups): both["found"]})
    return with_columns_once(df, {"clean_text": clean_text(F.col(col))})


def drop_unusable_reviews(df: DataFrame) -> DataFrame:
    """Keep rows with clean text and a non-empty product id."""
    return df.where(F.col("clean_text").isNotNull() & F.col("product_id").isNotNull()
                    & (F.col("product_id") != ""))


def add_word_count(df: DataFrame, normalized: bool = False) -> DataFrame:
    wc = normalized_word_count if normalized else word_count
    return with_columns_once(df, {"word_count": wc(F.col("clean_text"))})


def filter_min_words(df: DataFrame, n: int = 20, normalized: bool = False) -> DataFrame:
    """Add word_count (white-space-separated runs, null is 0) and keep rows with >= n."""
    return add_word_count(df, normalized).where(F.col("word_count") >= n)


def survivor_order(df: DataFrame, key: tuple[str, ...]) -> list[Column]:
    """Struct fields whose maximum picks the kept review (nulls lose)."""
    order = []
    for c in ("helpful_vote", "rating", "verified_purchase", "user_id", "timestamp"):
        if c in df.columns and c not in key:
            order += [F.col(c).isNotNull(), F.col(c)]
    return order


def dedup_reviews(df: DataFrame, key: tuple[str, ...] = REVIEW_KEY) -> DataFrame:
    """One row per key, all of its columns from one input row (see module docstring).

    Clean text is grouped by its 128-bit digest, so that no sort compares whole texts.
    """
    group = [c for c in key if c != "clean_text"]
    digest = [F.unhex(F.md5("clean_text")).alias("__digest")] if "clean_text" in key else []
    carried = [c for c in df.columns if c not in group]
    order = survivor_order(df, key)
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(c) for c in carried]
    best = F.max(F.struct(*fields)).alias("__best")
    return (df.groupBy(*group, *digest).agg(best)
            .select(*group, *[F.col("__best").getField(c).alias(c) for c in carried])
            .select(*df.columns))


def fill_review_defaults(df: DataFrame, rating: float = 3.0) -> DataFrame:
    """Null votes become 0, verified false, rating 3.0."""
    return df.fillna({"helpful_vote": 0, "verified_purchase": False, "rating": rating})


def cap_reviews(raw: DataFrame, n: int | None = 200_000, order: list[str] | None = None) -> DataFrame:
    """At most n rows, the same ones on every run; with `order`, column names, the first n by
    them, ascending and nulls last. None turns the cap off."""
    if n is None:
        return raw
    return first_by_order(raw, n, order) if order else first_by_hash(raw, n)


CLEAN_COLUMNS = ("product_id", "clean_text", "word_count", "rating", "helpful_vote",
                 "verified_purchase", "user_id", "timestamp")


def _no_tap(df: DataFrame, _stage: str) -> DataFrame:
    return df


def usable_reviews(raw: DataFrame, min_words: int = 20, extra: tuple[str, ...] = (),
                   tap=_no_tap, groups: tuple[tuple[str, ...], ...] = ()) -> DataFrame:
    """Reviews with a product id and at least `min_words` words of clean text, not
    deduplicated. `tap(df, stage)` may attach metrics (`DataFrame.observe`) to the rows
    loaded, with text and id, and long enough. `groups` is as for `clean_review_text`."""
    df = tap(raw, "reviews_loaded")
    df = spread(resolve_product_id(df).select(
        "product_id", "text", "rating", "helpful_vote", "verified_purchase", "user_id",
        "timestamp", *extra))
    df = tap(drop_unusable_reviews(clean_review_text(df, groups=groups).drop("text")), "reviews_with_text_and_id")
    df = filter_min_words(df, min_words, normalized=True).select(
        *CLEAN_COLUMNS, *extra, *([found_name(groups)] if groups else []))
    return tap(df, "reviews_min_words")


def clean_reviews(raw: DataFrame, min_words: int = 20, default_rating: float = 3.0,
                  tap=_no_tap, groups: tuple[tuple[str, ...], ...] = ()) -> DataFrame:
    """The whole review cleaning chain, narrowed to the columns the build uses before the
    dedup shuffle."""
    return fill_review_defaults(dedup_reviews(usable_reviews(raw, min_words, tap=tap, groups=groups)),
                                default_rating)


# DuckDB SQL for the cleaned reviews, used as an independent check of `clean_reviews`.
# Only `&amp;`, `&lt;`, `&gt;`, `&quot;` and `&#39;` occur in the review tables; the
# other steps are the same regular expressions in RE2 syntax.
WS_RE2 = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

CLEAN_TEXT_SQL = (
    "nullif(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "replace(replace(replace(replace(replace(nullif(text, ''), '&lt;', '<'), '&gt;', '>'), "
    "'&quot;', '\"'), '&#39;', ''''), '&amp;', '&'), "
    r"'<[^>]+>', ' ', 'g'), '\[\[[A-Z]+:[^\]]*\]\]', ' ', 'g'), '\[[A-Z]+:[^\]]*\]', ' ', 'g'), "
    f"'{WS_RE2}+', ' ', 'g')), '')"
)

USABLE_REVIEWS_SQL = f"""
with r as (
  select case when parent_asin is not null and parent_asin <> '' then parent_asin else asin end
           as product_id,
         {CLEAN_TEXT_SQL} as clean_text,
         rating, helpful_vote, verified_purchase, user_id, "timestamp", arrived_at
  from reviews
), u as (
  select *, cast(len(string_split(clean_text, ' ')) as integer) as word_count
  from r where clean_text is not null and product_id is not null and product_id <> ''
)
select * from u where word_count >= 20
"""

CLEAN_REVIEWS_SQL = f"""
with u as ({USABLE_REVIEWS_SQL}),
d as (
  select *, row_number() over (
      partition by product_id, clean_text
      order by helpful_vote desc nulls last, rating desc nulls last,
               verified_purchase desc nulls last, user_id desc nulls last,
               "timestamp" desc nulls last) as rn
  from u
)
select product_id, clean_text, word_count, coalesce(rating, 3.0)::float as rating,
       coalesce(helpful_vote, 0) as helpful_vote, coalesce(verified_purchase, false)
       as verified_purchase, user_id, "timestamp"
from d where rn = 1
"""

RESOLVE_PRODUCT_ID_SQL = """
select *, case when parent_asin is not null and parent_asin <> '' then parent_asin else asin end
       as product_id
from reviews
"""

CLEAN_REVIEW_TEXT_SQL = f"""
select text, {CLEAN_TEXT_SQL} as clean_text, asin, parent_asin, user_id from reviews
"""

DROP_UNUSABLE_REVIEWS_SQL = f"""
with r as (
  select case when parent_asin is not null and parent_asin <> '' then parent_asin else asin end
           as product_id, {CLEAN_TEXT_SQL} as clean_text, rating, helpful_vote,
         verified_purchase, user_id
  from reviews
)
select * from r where clean_text is not null and product_id is not null and product_id <> ''
"""

FILTER_MIN_WORDS_SQL = f"""
select product_id, clean_text, word_count from ({USABLE_REVIEWS_SQL})
"""

DEDUP_REVIEWS_SQL = f"""
select product_id, clean_text, word_count, rating, helpful_vote, verified_purchase, user_id
from (select *, row_number() over (
      partition by product_id, clean_text
      order by helpful_vote desc nulls last, rating desc nulls last,
               verified_purchase desc nulls last, user_id desc nulls last,
               "timestamp" desc nulls last) as rn
  from ({USABLE_REVIEWS_SQL}))
where rn = 1
"""

FILL_REVIEW_DEFAULTS_SQL = f"""
select product_id, clean_text, rating, helpful_vote, verified_purchase from ({CLEAN_REVIEWS_SQL})
"""
