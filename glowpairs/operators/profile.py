"""Product roll-up: counts, mean rating, percentages, dominant labels and top quotes.

Every per-product value is a fixed-size aggregate (counts, sums, `min` of a struct), so
Spark aggregates partially on each mapper and a product holding a third of all reviews
costs one small buffer per task, never a list of its reviews. The build aggregates the
reviews first and joins the one-row-per-product result to the catalog afterwards, so the
join moves products rather than reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COMPLAINT_PHRASES, CONCERN_LEXICON, SKIN_LEXICON
from ..functions.text import word_count
from .tagging import with_blocked

COUNT_COLUMNS = ("avg_rating", "review_count", "verified_count", "pos_count", "neg_count")
PROFILE_COLUMNS = ("product_id", "title", "price_raw", "budget_tier", *COUNT_COLUMNS)


def _wc(df: DataFrame) -> Column:
    return F.col("word_count") if "word_count" in df.columns else word_count(F.col("clean_text"))


def positive(c="rating") -> Column:
    return F.col(c) >= 4.0


def negative(c="rating") -> Column:
    return F.col(c) <= 2.0


def count_aggs() -> list[Column]:
    return [
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("verified_purchase")).alias("verified_count"),
        F.count_if(positive()).alias("pos_count"),
        F.count_if(negative()).alias("neg_count"),
    ]


def vote_aggs(skin=SKIN_LEXICON, concern=CONCERN_LEXICON) -> list[Column]:
    """One count per label: reviews whose skin_types contain it, or whose concern is it."""
    out = [F.count_if(F.array_contains("skin_types", label)).alias(f"__skin{i}")
           for i, (label, _) in enumerate(skin)]
    out += [F.count_if(F.col("concern") == label).alias(f"__concern{i}")
            for i, (label, _) in enumerate(concern)]
    return out


def _winner(prefix: str, lexicon) -> tuple[Column, Column]:
    """(label, votes) with the most votes; ties go to the earlier label; null if no votes."""
    best = F.array_max(F.array(*[
        F.struct(F.col(f"{prefix}{i}").alias("n"), F.lit(-i).alias("rank"), F.lit(label).alias("label"))
        for i, (label, _) in enumerate(lexicon)]))
    n = best.getField("n")
    return F.when(n > 0, best.getField("label")), F.when(n > 0, n).otherwise(F.lit(0)).cast("long")


def quote_aggs(df: DataFrame, min_words: int = 10) -> list[Column]:
    """Top positive quote (unblocked before blocked, then most votes, then text) and top
    negative quote (most votes, then text), as `min` of a struct. `df` has a `blocked` column."""
    wc = _wc(df)
    pos = F.when(positive() & (wc >= min_words),
                 F.struct("blocked", (-F.col("helpful_vote")).alias("nv"),
                          F.col("clean_text").alias("t")))
    neg = F.when(negative() & (wc >= min_words),
                 F.struct((-F.col("helpful_vote")).alias("nv"), F.col("clean_text").alias("t")))
    return [F.min(pos).alias("__pos"), F.min(neg).alias("__neg")]


def aggregate_products(tagged: DataFrame) -> DataFrame:
    """One row per product: listing fields (when present), mean rating and counts."""
    listing = [F.max(c).alias(a) for c, a in (("product_title", "title"), ("price_raw", "price_raw"),
                                              ("budget_tier", "budget_tier")) if c in tagged.columns]
    return tagged.groupBy("product_id").agg(*listing, *count_aggs())


def filter_min_reviews(profile: DataFrame, n: int = 5) -> DataFrame:
    return profile.where(F.col("review_count") >= n)


def product_percentages(profile: DataFrame) -> DataFrame:
    """verified_pct and pos_pct truncated (part / n * 100), pos_pct_rounded half-even."""
    n = F.col("review_count")
    return profile.withColumns({
        "verified_pct": (F.col("verified_count") / n * 100).cast("int"),
        "pos_pct": (F.col("pos_count") / n * 100).cast("int"),
        "pos_pct_rounded": F.rint(F.col("pos_count") / n * 100).cast("int"),
    })


def vote_skin_type(tagged: DataFrame, lexicon=SKIN_LEXICON) -> DataFrame:
    aggs = [F.count_if(F.array_contains("skin_types", label)).alias(f"__skin{i}")
            for i, (label, _) in enumerate(lexicon)]
    label, n = _winner("__skin", lexicon)
    return tagged.groupBy("product_id").agg(*aggs).select(
        "product_id", label.alias("skin_type"), n.alias("skin_type_votes"))


def vote_concern(tagged: DataFrame, lexicon=CONCERN_LEXICON) -> DataFrame:
    aggs = [F.count_if(F.col("concern") == label).alias(f"__concern{i}")
            for i, (label, _) in enumerate(lexicon)]
    label, n = _winner("__concern", lexicon)
    return tagged.groupBy("product_id").agg(*aggs).select(
        "product_id", label.alias("concern"), n.alias("concern_votes"))


def product_stats(tagged: DataFrame, skin=SKIN_LEXICON, concern=CONCERN_LEXICON,
                  quote_min_words: int = 10, blocklist=COMPLAINT_PHRASES) -> DataFrame:
    """Everything the pairs need that comes from reviews, in one partial aggregation.

    When the reviews already carry their listing, its title, raw price and tier come along.
    """
    skin_label, _ = _winner("__skin", skin)
    concern_label, _ = _winner("__concern", concern)
    listing = [(c, a) for c, a in (("product_title", "title"), ("price_raw", "price_raw"),
                                   ("budget_tier", "budget_tier")) if c in tagged.columns]
    tagged = with_blocked(tagged, blocklist)
    return (tagged.groupBy("product_id")
            .agg(*[F.max(c).alias(a) for c, a in listing], *count_aggs(),
                 *vote_aggs(skin, concern), *quote_aggs(tagged, quote_min_words))
            .select("product_id", *[a for _, a in listing], *COUNT_COLUMNS,
                    skin_label.alias("skin_type"), concern_label.alias("concern"),
                    F.col("__pos.t").alias("top_pos"), F.col("__neg.t").alias("top_neg")))


def attach_listing(stats: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Join product stats to one listing per product, or give the placeholder listing."""
    if catalog is None:
        return stats.withColumns({"title": F.lit("Unknown Product"),
                                  "price_raw": F.lit(None).cast("string"),
                                  "budget_tier": F.lit("unknown")})
    listing = catalog.select("product_id", F.col("product_title").alias("title"),
                             "price_raw", "budget_tier")
    return stats.join(listing, "product_id", "inner")


def product_profiles(tagged_joined: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Profiles of products with at least `min_reviews` joined reviews."""
    prof = product_percentages(filter_min_reviews(product_stats(tagged_joined), min_reviews))
    return prof.select(*PROFILE_COLUMNS, "verified_pct", "pos_pct", "pos_pct_rounded",
                       "skin_type", "concern")


def _ranked(cands: DataFrame, part: list[str], k: int) -> DataFrame:
    # rank <= k over a window is planned with a partial per-group limit before the shuffle
    w = Window.partitionBy(*part).orderBy(F.col("helpful_vote").desc(), F.col("clean_text").asc())
    return cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def rank_quotes(tagged: DataFrame, k: int = 3, min_words: int = 10) -> DataFrame:
    """Per product and polarity, the k most helpful reviews of at least `min_words` words."""
    wc = _wc(tagged)
    polarity = F.when(positive(), "positive").when(negative(), "negative")
    cands = (tagged.where(wc >= min_words)
             .select("product_id", polarity.alias("polarity"), "helpful_vote", "clean_text")
             .where(F.col("polarity").isNotNull()))
    return _ranked(cands, ["product_id", "polarity"], k).select(
        "product_id", "polarity", F.col("rank").cast("int"), "helpful_vote", "clean_text")


def select_clean_positives(tagged: DataFrame, blocklist=COMPLAINT_PHRASES, k: int = 3,
                           min_words: int = 10) -> DataFrame:
    """Top k positive quotes, taken only from unblocked ones when any exist."""
    wc = _wc(tagged)
    cands = (with_blocked(tagged.where(positive() & (wc >= min_words)), blocklist)
             .select("product_id", "helpful_vote", "blocked", "clean_text"))
    # top k per (product, blocked): at most 2k rows per product survive this step
    top = _ranked(cands, ["product_id", "blocked"], k)
    keep = F.min("blocked").over(Window.partitionBy("product_id"))
    return (top.withColumn("__keep", keep).where(F.col("blocked") == F.col("__keep"))
            .select("product_id", F.col("rank").cast("int"), "helpful_vote", "blocked", "clean_text"))
