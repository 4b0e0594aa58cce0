"""Each step of the build as a job over a folder of Parquet tables.

`base` holds reviews.parquet, product_meta.parquet, feed_lines.parquet, qa_pairs.parquet
and user_questions.parquet. Every job reads whole tables and returns a DataFrame; jobs
that write (splits, previews, whole builds) put their output in a new folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, SPLITS
from ..operators import audit
from ..operators import catalog as cat
from ..operators import insights
from ..operators import pairs as pr
from ..operators import passages
from ..operators import profile as pf
from ..operators import recommend as rc
from ..operators import repair
from ..operators import reports as rp
from ..operators import reviews as rev
from ..operators import split as sp
from ..operators import tagging as tg
from ..operators import training as tr
from ..operators import trends
from ..operators.validation import validate_dataset as _validate_dataset
from ..schemas import PAIR_NAMES, REVIEW_SCHEMA
from ..sources import feeds
from ..sources import splits as sinks
from . import build as bd
from . import landing
from . import storage
from . import training as ptr
from .training import publish_preview_profile as _publish


log = logging.getLogger(__name__)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def raw_reviews(spark: SparkSession, base: str, arrival: bool = True) -> DataFrame:
    """The review table with the fixed review schema (and its arrival time)."""
    df = table(spark, base, "reviews")
    cols = [F.col(f.name).cast(f.dataType) for f in REVIEW_SCHEMA]
    return df.select(*cols, "arrived_at") if arrival else df.select(*cols)


def raw_catalog(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "product_meta")


def _clean(spark, base):
    return rev.clean_reviews(raw_reviews(spark, base, arrival=False))


def _catalog(spark, base):
    return cat.clean_catalog(raw_catalog(spark, base))


def _tagged(spark, base):
    return tg.tag_reviews(_clean(spark, base))


def _listed(per_product: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """Keep the rows of products in the clean catalog. Reviews are reduced per product first,
    so a product with very many reviews sends few rows to the join."""
    return per_product.join(_catalog(spark, base).select("product_id"), "product_id", "left_semi")


def _profiles(spark, base):
    return bd.profiles_from_clean(_clean(spark, base), _catalog(spark, base))


# -- catalog ---------------------------------------------------------------------------

def select_catalog(spark: SparkSession, base: str) -> DataFrame:
    return cat.select_catalog(raw_catalog(spark, base))


def parse_prices(spark: SparkSession, base: str) -> DataFrame:
    return cat.parse_prices(select_catalog(spark, base)).select("product_id", "price_raw", "price_num")


def assign_budget_tier(spark: SparkSession, base: str) -> DataFrame:
    df = cat.assign_budget_tier(cat.parse_prices(select_catalog(spark, base)))
    return df.select("product_id", "price_num", "budget_tier")


def filter_domain(spark: SparkSession, base: str) -> DataFrame:
    df = cat.assign_budget_tier(cat.parse_prices(select_catalog(spark, base)))
    return cat.filter_domain(df).select(*cat.CATALOG_COLUMNS)


def dedup_catalog(spark: SparkSession, base: str) -> DataFrame:
    return cat.dedup_catalog(filter_domain(spark, base))


def clean_catalog(spark: SparkSession, base: str) -> DataFrame:
    return _catalog(spark, base).select(*cat.CATALOG_COLUMNS)


def placeholder_catalog(spark: SparkSession, base: str) -> DataFrame:
    return cat.placeholder_catalog(_clean(spark, base)).select(
        "product_id", "clean_text", "rating", "product_title", "price_raw", "price_num",
        "budget_tier", "store")


# -- reviews ---------------------------------------------------------------------------

def resolve_product_id(spark: SparkSession, base: str) -> DataFrame:
    return rev.resolve_product_id(raw_reviews(spark, base))


def clean_review_text(spark: SparkSession, base: str) -> DataFrame:
    return rev.clean_review_text(raw_reviews(spark, base)).select(
        "text", "clean_text", "asin", "parent_asin", "user_id")


def _usable(spark, base):
    df = rev.clean_review_text(rev.resolve_product_id(raw_reviews(spark, base)))
    return rev.drop_unusable_reviews(df)


def drop_unusable_reviews(spark: SparkSession, base: str) -> DataFrame:
    return _usable(spark, base).select("product_id", "clean_text", "rating", "helpful_vote",
                                       "verified_purchase", "user_id")


def filter_min_words(spark: SparkSession, base: str) -> DataFrame:
    return rev.filter_min_words(_usable(spark, base), 20, normalized=True).select(
        "product_id", "clean_text", "word_count")


def dedup_reviews(spark: SparkSession, base: str) -> DataFrame:
    df = rev.filter_min_words(_usable(spark, base), 20, normalized=True).select(
        "product_id", "clean_text", "word_count", "rating", "helpful_vote", "verified_purchase",
        "user_id", "timestamp")
    return rev.dedup_reviews(df).drop("timestamp")


def fill_review_defaults(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base).select("product_id", "clean_text", "rating", "helpful_vote",
                                      "verified_purchase")


def clean_reviews(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base).select(*rev.CLEAN_COLUMNS)


def cap_reviews(spark: SparkSession, base: str) -> DataFrame:
    return rev.cap_reviews(raw_reviews(spark, base), 200_000)


def tag_skin_types(spark: SparkSession, base: str) -> DataFrame:
    return tg.tag_skin_types(_clean(spark, base)).select("product_id", "clean_text", "skin_types")


def tag_concern(spark: SparkSession, base: str) -> DataFrame:
    return tg.tag_concern(_clean(spark, base)).select("product_id", "clean_text", "concern")


def join_catalog(spark: SparkSession, base: str) -> DataFrame:
    return cat.join_catalog(_clean(spark, base), _catalog(spark, base)).select(
        "product_id", "clean_text", "rating", "helpful_vote", "verified_purchase",
        "product_title", "price_raw", "price_num", "budget_tier", "store")


def truncate_quotes(spark: SparkSession, base: str) -> DataFrame:
    return pr.truncate_quotes(_clean(spark, base)).select("product_id", "clean_text", "q30",
                                                          "q35", "q40")


# -- products --------------------------------------------------------------------------

def aggregate_products(spark: SparkSession, base: str) -> DataFrame:
    counts = pf.aggregate_products(_tagged(spark, base))
    return pf.attach_listing(counts, _catalog(spark, base)).select(*pf.PROFILE_COLUMNS)


def filter_min_reviews(spark: SparkSession, base: str) -> DataFrame:
    return pf.filter_min_reviews(aggregate_products(spark, base))


def product_percentages(spark: SparkSession, base: str) -> DataFrame:
    return pf.product_percentages(filter_min_reviews(spark, base)).select(
        "product_id", "review_count", "verified_pct", "pos_pct", "pos_pct_rounded")


def vote_skin_type(spark: SparkSession, base: str) -> DataFrame:
    return _listed(pf.vote_skin_type(_tagged(spark, base)), spark, base)


def vote_concern(spark: SparkSession, base: str) -> DataFrame:
    return _listed(pf.vote_concern(_tagged(spark, base)), spark, base)


def product_profiles(spark: SparkSession, base: str) -> DataFrame:
    return _profiles(spark, base).select(*pf.PROFILE_COLUMNS, "verified_pct", "pos_pct",
                                         "pos_pct_rounded", "skin_type", "concern")


def rank_quotes(spark: SparkSession, base: str) -> DataFrame:
    return _listed(pf.rank_quotes(_tagged(spark, base)), spark, base)


def select_clean_positives(spark: SparkSession, base: str) -> DataFrame:
    return _listed(pf.select_clean_positives(_tagged(spark, base)), spark, base)


# -- pairs -----------------------------------------------------------------------------

def product_context(spark: SparkSession, base: str) -> DataFrame:
    return pr.product_context(_profiles(spark, base)).select(*pr.CONTEXT_COLUMNS)


def classify_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return pr.classify_sentiment(pr.product_context(_profiles(spark, base))).select(
        "product_id", "rating", "band")


def pick_templates(spark: SparkSession, base: str) -> DataFrame:
    return pr.pick_templates(pr.product_context(_profiles(spark, base))).select(
        "product_id", "rec_variant", "sum_variant", "spec_variant")


def recommendation_pairs(spark: SparkSession, base: str) -> DataFrame:
    return pr.recommendation_pairs(_profiles(spark, base))


def summary_pairs(spark: SparkSession, base: str) -> DataFrame:
    return pr.summary_pairs(_profiles(spark, base))


def specific_qa_pairs(spark: SparkSession, base: str) -> DataFrame:
    return pr.specific_qa_pairs(_profiles(spark, base))


def generate_pairs(spark: SparkSession, base: str) -> DataFrame:
    return pr.generate_pairs(_profiles(spark, base))


def stage_funnel(spark: SparkSession, base: str) -> DataFrame:
    return bd.stage_funnel(raw_reviews(spark, base, arrival=False), raw_catalog(spark, base))


# -- whole builds ----------------------------------------------------------------------

def build_instruction_dataset(spark: SparkSession, base: str) -> DataFrame:
    out = storage.scratch_path(spark, "dataset")
    res = bd.run(spark, f"{base}/reviews.parquet", f"{base}/product_meta.parquet", out,
                 work=f"{out}/_work", fmt="parquet")
    return res.pairs.select(*PAIR_NAMES, "split")


def build_without_catalog(spark: SparkSession, base: str) -> DataFrame:
    out = storage.scratch_path(spark, "dataset-nocatalog")
    res = bd.run(spark, f"{base}/reviews.parquet", None, out, work=f"{out}/_work", fmt="parquet")
    return res.pairs.select(*PAIR_NAMES, "split")


# -- qa_pairs based --------------------------------------------------------------------

def _qa(spark, base):
    return table(spark, base, "qa_pairs")


def render_chat_text(spark: SparkSession, base: str) -> DataFrame:
    return pr.render_chat_text(_qa(spark, base)).select(*PAIR_NAMES, "split")


def split_by_product(spark: SparkSession, base: str) -> DataFrame:
    return sp.split_by_product(_qa(spark, base))


def select_split(spark: SparkSession, base: str) -> DataFrame:
    """Each split selected in turn; together they hold every assigned row once."""
    qa = _qa(spark, base)
    out = None
    for s in SPLITS:
        part = sp.select_split(qa, s)
        out = part if out is None else out.unionByName(part)
    return out


def distinct_products(spark: SparkSession, base: str) -> DataFrame:
    return sp.distinct_products(_qa(spark, base))


def fold_to_ascii(spark: SparkSession, base: str) -> DataFrame:
    return tr.fold_to_ascii(_qa(spark, base)).select("product_id", "output", "output_ascii")


def filter_training_pairs(spark: SparkSession, base: str) -> DataFrame:
    return tr.filter_training_pairs(_qa(spark, base)).select(
        "split", "instruction", "output", "type", "skin_type", "problem", "budget", "product_id")


def format_training_text(spark: SparkSession, base: str) -> DataFrame:
    return tr.format_training_text(tr.filter_training_pairs(_qa(spark, base))).select(
        "split", "product_id", "type", "text")


def cap_training_set(spark: SparkSession, base: str) -> DataFrame:
    train = format_training_text(spark, base).where(F.col("split") == "train")
    return tr.cap_training_set(train)


def format_inference_prompts(spark: SparkSession, base: str) -> DataFrame:
    return tr.format_inference_prompts(table(spark, base, "user_questions"))


def pair_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return rp.pair_type_counts(_qa(spark, base))


def top_skin_types(spark: SparkSession, base: str) -> DataFrame:
    return rp.top_skin_types(_qa(spark, base))


def budget_counts(spark: SparkSession, base: str) -> DataFrame:
    return rp.budget_counts(_qa(spark, base))


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    return rp.split_sizes(_qa(spark, base))


def profile_preview(spark: SparkSession, base: str) -> DataFrame:
    return rp.profile_values(_qa(spark, base))


def output_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    return rp.output_length_histogram(_qa(spark, base))


def approx_output_length_median(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_output_length_median(_qa(spark, base))


def validate_dataset(spark: SparkSession, base: str) -> DataFrame:
    return _validate_dataset(_qa(spark, base))


def write_splits(spark: SparkSession, base: str) -> DataFrame:
    out = storage.scratch_path(spark, "splits")
    sinks.write_splits(_qa(spark, base), out)
    return sinks.read_splits(spark, out)


def write_preview(spark: SparkSession, base: str) -> DataFrame:
    path = storage.scratch_path(spark, "preview")
    sinks.write_preview(_qa(spark, base).where(F.col("split") == "train"), path, 100)
    return sinks.read_preview(spark, path)


def publish_preview_profile(spark: SparkSession, base: str) -> DataFrame:
    path = storage.scratch_path(spark, "preview")
    return _publish(_qa(spark, base).where(F.col("split") == "train"), path, 100)


# -- product histograms ----------------------------------------------------------------

def _profile_values(spark, base):
    # each histogram reads its input twice (range, then bins); the one-row-per-product
    # table is written once so the review pipeline behind it runs once
    cols = _profiles(spark, base).select("avg_rating", "review_count", "verified_pct")
    return storage.materialize(cols, storage.scratch_path(spark, "profile-values"))


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    return rp.rating_histogram(_profile_values(spark, base))


def review_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    return rp.review_count_histogram(_profile_values(spark, base))


def verified_histogram(spark: SparkSession, base: str) -> DataFrame:
    return rp.verified_histogram(_profile_values(spark, base))


def dataset_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the report table, log pairs per type and per split, and return the table."""
    report = storage.materialize(rp.dataset_report(_qa(spark, base), _profile_values(spark, base)),
                                 storage.scratch_path(spark, "dataset-report"))
    for row in report.where(F.col("report").isin("type", "split")).collect():
        log.info("%s %s: %s pairs", row.report, row.item, row.pairs)
    return report


# -- audits and answers ----------------------------------------------------------------

def audit_answers(spark: SparkSession, base: str) -> DataFrame:
    # read for the counts and for the quotes, so cleaned once
    clean = storage.materialize(_clean(spark, base).select("product_id", "clean_text", "rating"),
                                storage.scratch_path(spark, "audited-reviews"))
    return audit.audit_answers(_qa(spark, base), clean)


def explain_missing_products(spark: SparkSession, base: str) -> DataFrame:
    return audit.explain_missing_products(resolve_product_id(spark, base), _clean(spark, base),
                                          raw_catalog(spark, base))


def recommend_products(spark: SparkSession, base: str) -> DataFrame:
    usable = rev.usable_reviews(raw_reviews(spark, base, arrival=False))
    return rc.recommend_products(table(spark, base, "user_questions"), usable, _catalog(spark, base))


def find_review_passages(spark: SparkSession, base: str) -> DataFrame:
    return passages.find_passages(table(spark, base, "user_questions"), join_catalog(spark, base))


def find_rating_shifts(spark: SparkSession, base: str) -> DataFrame:
    return trends.find_rating_shifts(raw_reviews(spark, base, arrival=False))


def count_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Write a sketch of the reviewers per product and month, and count people from those."""
    monthly = storage.materialize(trends.monthly_reviewers(raw_reviews(spark, base, arrival=False)),
                                  storage.scratch_path(spark, "monthly-reviewers"))
    return trends.count_reviewers(trends.all_products(monthly))


def find_alternatives(spark: SparkSession, base: str) -> DataFrame:
    return insights.find_alternatives(raw_reviews(spark, base, arrival=False))


def rate_by_skin_type(spark: SparkSession, base: str) -> DataFrame:
    return insights.rate_by_skin_type(rev.usable_reviews(raw_reviews(spark, base, arrival=False)), _catalog(spark, base))


def restore_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write the reviews with restored ids as a table that a build can read, and report what changed."""
    restored = storage.materialize(repair.restore_product_ids(raw_reviews(spark, base)),
                                   storage.scratch_path(spark, "restored-reviews"))
    return repair.restored_id_report(restored)


def predict_missing_ratings(spark: SparkSession, base: str) -> DataFrame:
    return repair.predict_ratings(rev.usable_reviews(raw_reviews(spark, base, arrival=False)))


# -- raw feeds -------------------------------------------------------------------------

def _feed(spark, base, feed):
    return table(spark, base, "feed_lines").where(F.col("feed") == feed)


def read_reviews(spark: SparkSession, base: str) -> DataFrame:
    return feeds.parse_review_lines(_feed(spark, base, "reviews"))


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return feeds.parse_catalog_lines(_feed(spark, base, "meta"))


def validate_review_feed(spark: SparkSession, base: str) -> DataFrame:
    return landing.validate_feeds(table(spark, base, "feed_lines"), storage.scratch_path(spark, "validated-feeds"))


def load_raw_feeds(spark: SparkSession, base: str) -> DataFrame:
    return landing.load_raw_feeds(table(spark, base, "feed_lines"), storage.scratch_path(spark, "raw-feeds"))


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    return feeds.quarantine_report(table(spark, base, "feed_lines"))
