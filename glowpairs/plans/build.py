"""The whole dataset build, its restartable runner, incremental upserts and the funnel.

Plan of `build_dataset`: one scan per input and three shuffles. Reviews are deduplicated
on (product_id, clean_text), then rolled up per product with fixed-size partial
aggregates (counts, label votes, top quotes); the catalog is deduplicated per product;
and the two product-level tables meet in one join. Pairs are generated from the joined
profiles without another shuffle and assigned to splits by a hash of the product id.

`run` adds the sinks. Each stage is written once under a work folder named by a
fingerprint of the inputs and settings, so a restarted run reads finished stages back
instead of recomputing them, and each split folder is replaced by Spark's overwrite
commit, so a finished run leaves exactly one copy of every pair.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, SPLITS, BuildConfig
from ..operators import catalog as cat
from ..operators import reviews as rev
from ..operators.pairs import generate_pairs, render_chat_text
from ..operators.profile import (attach_listing, filter_min_reviews, product_percentages,
                                 product_stats)
from ..operators.reports import dataset_report
from ..operators.split import assign_splits
from ..operators.tagging import phrase_groups, tag_reviews
from ..functions.phrases import found_name
from ..schemas import PAIR_NAMES
from ..sources import splits as sinks
from . import storage

log = logging.getLogger(__name__)


class Taps:
    """Row counts observed while a stage's rows flow past (`DataFrame.observe`), so that
    the funnel needs no extra pass over the data."""

    def __init__(self):
        self._obs: dict[str, Observation] = {}

    def __call__(self, df: DataFrame, stage: str, exprs=None) -> DataFrame:
        obs = Observation(f"{stage}-{uuid.uuid4().hex[:8]}")
        self._obs[stage] = obs
        exprs = exprs or [F.count(F.lit(1)).alias(stage)]
        return df.observe(obs, *exprs)

    def values(self) -> dict[str, int]:
        out: dict[str, int] = {}
        for obs in self._obs.values():
            out.update({k: (int(v) if v is not None else 0) for k, v in obs.get.items()})
        return out


def _no_tap(df: DataFrame, _stage: str, exprs=None) -> DataFrame:
    return df


def prepare_reviews(raw: DataFrame, cfg: BuildConfig = DEFAULT, tap=_no_tap, groups=()) -> DataFrame:
    capped = rev.cap_reviews(raw, cfg.review_cap)
    return rev.clean_reviews(capped, cfg.min_review_words, cfg.default_rating, tap=tap, groups=groups)


def _all_phrases(cfg: BuildConfig) -> tuple[tuple[str, ...], ...]:
    return phrase_groups(cfg.skin_lexicon, cfg.concern_lexicon, blocklist=cfg.complaint_phrases)


def prepare_catalog(raw: DataFrame | None, cfg: BuildConfig = DEFAULT) -> DataFrame | None:
    if raw is None:
        return None
    return cat.clean_catalog(raw, cfg.low_price, cfg.high_price, cfg.domain_keywords)


def profiles_from_clean(clean: DataFrame, catalog: DataFrame | None,
                        cfg: BuildConfig = DEFAULT, tap=_no_tap) -> DataFrame:
    """Per-product profile with top quotes, for products with enough joined reviews."""
    found = [c for c in clean.columns if c == found_name(_all_phrases(cfg))]
    tagged = tag_reviews(clean.select("product_id", "clean_text", "word_count", "rating",
                                      "helpful_vote", "verified_purchase", *found),
                         cfg.skin_lexicon, cfg.concern_lexicon, cfg.complaint_phrases)
    stats = product_stats(tagged, cfg.skin_lexicon, cfg.concern_lexicon,
                          cfg.quote_min_words, cfg.complaint_phrases)
    joined = tap(attach_listing(stats, catalog), "joined",
                 [F.sum("review_count").alias("joined_reviews"),
                  F.count(F.lit(1)).alias("joined_products")])
    return product_percentages(filter_min_reviews(joined, cfg.min_product_reviews))


def pairs_from_profiles(profiles: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    pairs = render_chat_text(generate_pairs(profiles, cfg), cfg.pair_system_prompt)
    return assign_splits(pairs, cfg.split_weights, cfg.seed).select(*PAIR_NAMES, "split")


def build_dataset(reviews: DataFrame, catalog: DataFrame | None = None,
                  cfg: BuildConfig = DEFAULT) -> DataFrame:
    """Raw reviews (and catalog, if any) to chat-formatted pairs with their split."""
    clean = prepare_reviews(reviews, cfg, groups=_all_phrases(cfg))
    profiles = profiles_from_clean(clean, prepare_catalog(catalog, cfg), cfg)
    return pairs_from_profiles(profiles, cfg)


def fingerprint(*parts) -> str:
    return hashlib.md5(repr(parts).encode("utf-8")).hexdigest()[:16]


@dataclass
class BuildRun:
    """Outputs of `run`: the final split folders read back, the funnel, and the report table."""

    pairs: DataFrame
    funnel: DataFrame
    report: DataFrame
    out: str
    preview: str


class _Stages:
    """Stage tables under work/<fingerprint>/. A finished stage has a marker file holding
    the row counts observed while it was written; a restarted run reuses it."""

    def __init__(self, spark: SparkSession, work: str, key: str):
        self.spark, self.base = spark, f"{work}/{key}"
        self.metrics: dict[str, int] = {}

    def get(self, name: str, make) -> DataFrame:
        path, done = f"{self.base}/{name}", f"{self.base}/{name}.done"
        if storage.exists(self.spark, done):
            log.info("stage %s: reusing %s", name, path)
            self.metrics.update(json.loads(self.spark.read.text(done).first()[0] or "{}"))
            return self.spark.read.parquet(path)
        t0 = time.perf_counter()
        taps = Taps()
        make(taps).write.mode("overwrite").parquet(path)
        table = self.spark.read.parquet(path)
        metrics = {**taps.values(), name: table.count()}
        storage.write_marker(self.spark, done, json.dumps(metrics))
        self.metrics.update(metrics)
        log.info("stage %s: %s rows in %.1fs", name, metrics[name], time.perf_counter() - t0)
        return table


def _write_stages(stages: _Stages, raw: DataFrame, meta: DataFrame | None, cfg: BuildConfig,
                  until: str | None = None) -> DataFrame | None:
    """Write (or reuse) clean_reviews, clean_catalog, profiles and pairs in order; the
    pairs table, or None when `until` names an earlier stage."""
    clean = stages.get("clean_reviews", lambda tap: prepare_reviews(raw, cfg, tap))
    if until == "clean_reviews":
        return None
    catalog = None
    if meta is not None:
        catalog = stages.get("clean_catalog", lambda tap: prepare_catalog(tap(meta, "catalog_loaded"), cfg))
    if until == "clean_catalog":
        return None
    profiles = stages.get("profiles", lambda tap: profiles_from_clean(clean, catalog, cfg, tap))
    if until == "profiles":
        return None
    pairs = stages.get("pairs", lambda tap: pairs_from_profiles(profiles, cfg))
    if until == "pairs":
        return None
    return pairs


def run(spark: SparkSession, reviews_path: str, catalog_path: str | None, out: str,
        work: str | None = None, cfg: BuildConfig = DEFAULT, fmt: str = "json",
        until: str | None = None) -> BuildRun | None:
    """Read the feeds, build, write train/val/test and a preview, and report.

    Restarting with the same arguments after a failure, also in a new session, resumes from
    the last finished stage: stages lie in `work`, by default beside `out`, under a key made
    of the settings and of the name, size and time of every input file. Changed, added or
    newly found inputs give a new key and so a fresh build. The figures of the dataset
    (`dataset_report`) are written to `out`/report, and pairs per type and split are logged. `until` stops after the named stage (clean_reviews, clean_catalog, profiles,
    pairs), which leaves the work folder ready for a later run.
    """
    from ..sources.feeds import read_catalog, read_reviews

    work = work or f"{out.rstrip('/')}-work"
    inputs = [storage.signature(spark, path) if path else None for path in (reviews_path, catalog_path)]
    stages = _Stages(spark, work, fingerprint(inputs, fmt, cfg))
    raw = read_reviews(spark, reviews_path, fmt)
    meta = read_catalog(spark, catalog_path, fmt) if catalog_path else None
    if meta is None:
        log.warning("no catalog at %s: every product gets the placeholder listing", catalog_path)

    pairs = _write_stages(stages, raw, meta, cfg, until)
    if pairs is None:
        return None

    sinks.write_splits(pairs, out, parts=-(-stages.metrics["pairs"] // cfg.pairs_per_part))
    final = sinks.read_splits(spark, out)
    preview = f"{out}/preview"
    sinks.write_preview(final.where(F.col("split") == "train"), preview, cfg.preview_rows)

    counts = _funnel_counts(stages.metrics)
    funnel = _funnel_frame(spark, counts)
    profiles = spark.read.parquet(f"{stages.base}/profiles")
    report = storage.materialize(dataset_report(final, profiles), f"{out}/report")
    for row in report.where(F.col("report").isin("type", "split")).collect():
        log.info("%s %s: %s pairs", row.report, row.item, row.pairs)
    for i, name in enumerate(FUNNEL_STAGES, start=1):
        log.info("%2d %-26s %s", i, name, counts[name])
    return BuildRun(final, funnel, report, out, preview)


FUNNEL_STAGES = ("reviews_loaded", "reviews_with_text_and_id", "reviews_min_words",
                 "reviews_deduplicated", "catalog_loaded", "catalog_clean", "joined_reviews",
                 "joined_products", "profiles", "pairs")


def _funnel_frame(spark: SparkSession, counts: dict[str, int | None]) -> DataFrame:
    rows, prev = [], None
    for i, name in enumerate(FUNNEL_STAGES, start=1):
        n = counts.get(name)
        removed = (prev - n) if name in ("reviews_with_text_and_id", "reviews_deduplicated") \
            and prev is not None and n is not None else None
        rows.append((i, name, n, removed))
        prev = n
    return spark.createDataFrame(rows, "step int, stage string, rows bigint, removed bigint")


def _funnel_counts(m: dict[str, int]) -> dict[str, int | None]:
    return {
        "reviews_loaded": m.get("reviews_loaded"),
        "reviews_with_text_and_id": m.get("reviews_with_text_and_id"),
        "reviews_min_words": m.get("reviews_min_words"),
        "reviews_deduplicated": m.get("clean_reviews"),
        "catalog_loaded": m.get("catalog_loaded"),
        "catalog_clean": m.get("clean_catalog"),
        "joined_reviews": m.get("joined_reviews"),
        "joined_products": m.get("joined_products"),
        "profiles": m.get("profiles"),
        "pairs": m.get("pairs"),
    }


def stage_funnel(reviews: DataFrame, catalog: DataFrame | None, cfg: BuildConfig = DEFAULT,
                 work: str | None = None) -> DataFrame:
    """Rows kept at each stage of the build. The stages are written once under `work`
    (by default a new folder under the checkpoint root), exactly as `run` writes them, and
    the counts are observed during those writes, so no stage is computed twice or held in
    executor memory, and a lost executor costs only its own tasks."""
    spark = reviews.sparkSession
    work = work or storage.scratch_path(spark, "funnel")
    stages = _Stages(spark, work, uuid.uuid4().hex[:16])
    _write_stages(stages, reviews, catalog, cfg)
    return _funnel_frame(spark, _funnel_counts(stages.metrics))


def upsert_product_pairs(spark: SparkSession, history: DataFrame, batch: DataFrame,
                         catalog: DataFrame | None, out: str, cfg: BuildConfig = DEFAULT,
                         work: str | None = None) -> DataFrame:
    """Regenerate the pairs of products that have a review in `batch` and replace them in
    the split folders under `out`; other products' rows are kept as they are.

    `history` holds the reviews the folders were built from; old and new reviews of each
    affected product are rebuilt together. Applying the same batch again changes nothing,
    since repeated reviews collapse in deduplication and splits depend only on the id.

    Of split folders that are dealt into parts, only those parts are read and replaced that hold an
    affected product. Their new content is written before any of them is touched, and a note beside
    the folders says where it lies until they are replaced. A call after an interruption
    first finishes that replacement, so no unaffected product is lost.
    """
    affected = (rev.resolve_product_id(batch).select("product_id")
                .where(F.col("product_id").isNotNull() & (F.col("product_id") != "")).distinct())
    return _replace_products(spark, affected, history.unionByName(batch, allowMissingColumns=True),
                             catalog, out, cfg, work)


def withdraw_reviewers(spark: SparkSession, reviews: DataFrame, withdrawn: DataFrame,
                       catalog: DataFrame | None, out: str, cfg: BuildConfig = DEFAULT,
                       work: str | None = None) -> DataFrame:
    """Take the reviews of the people in `withdrawn` (user_id) out of the split folders.

    Products that had such a review are rebuilt from the others in `reviews`, or lose their
    pairs if too few are left; other products' rows are kept as they are. A text that someone
    else also delivered for the product stays. Reviews without a user_id are never withdrawn.
    Applying the same list again changes nothing, and an interrupted call is finished by the
    next one, as for `upsert_product_pairs`.
    """
    users = withdrawn.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    affected = (rev.resolve_product_id(reviews).select("product_id", "user_id")
                .where(F.col("user_id").isNotNull() & (F.col("product_id") != ""))
                .join(users, "user_id", "left_semi").select("product_id").distinct())
    return _replace_products(spark, affected, reviews.join(users, "user_id", "left_anti"), catalog, out, cfg, work)


def _replace_products(spark: SparkSession, affected: DataFrame, reviews: DataFrame, catalog: DataFrame | None,
                      out: str, cfg: BuildConfig, work: str | None) -> DataFrame:
    """Rebuild the affected products from `reviews` and replace their pairs under `out`."""
    work = f"{work or f'{out}/_upsert'}/{uuid.uuid4().hex[:12]}"
    note = f"{out}/pending.note"
    if unfinished := storage.read_marker(spark, note):
        _put(spark, out, json.loads(unfinished))
        storage.write_marker(spark, note)
    parts = sinks.part_count(spark, out)
    affected = storage.materialize(
        assign_splits(affected, cfg.split_weights, cfg.seed).withColumn("part", sinks.product_part(parts)), f"{work}/affected")
    touched = rev.resolve_product_id(reviews).join(affected, "product_id", "left_semi").drop("product_id")
    if catalog is not None:
        catalog = catalog.join(affected, catalog["parent_asin"] == affected["product_id"], "left_semi")
    new_pairs = build_dataset(touched, catalog, cfg)
    change = {"pairs": f"{work}/merged", "parts": parts, "affected": None}
    if parts > 1:
        places = affected.groupBy("split").agg(F.array_sort(F.collect_set("part"))).collect()
        change["affected"] = {split: numbers for split, numbers in places}
        old = sinks.read_parts(spark, out, change["affected"], parts)
    else:
        old = sinks.read_splits(spark, out)
    kept = old.join(affected, "product_id", "left_anti")
    storage.materialize(kept.unionByName(new_pairs.select(*kept.columns)), change["pairs"])
    storage.write_marker(spark, note, json.dumps(change))
    _put(spark, out, change)
    storage.write_marker(spark, note)
    return sinks.read_splits(spark, out)


def _put(spark: SparkSession, out: str, change: dict) -> None:
    """Replace the changed parts of the split folders, or the whole folders where they have no parts."""
    pairs = spark.read.parquet(change["pairs"])
    if change["affected"] is None:
        sinks.write_splits(pairs, out)
    else:
        sinks.replace_parts(pairs, out, change["affected"], change["parts"])


__all__ = ["build_dataset", "run", "stage_funnel", "upsert_product_pairs", "withdraw_reviewers", "SPLITS"]
