"""Audits, explanations, recommendations, reports and feed landing on small made-up tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from glowpairs.operators import audit, recommend
from glowpairs.operators.reports import dataset_report
from glowpairs.operators.reviews import clean_reviews, dedup_reviews
from glowpairs.plans import build as bd
from glowpairs.plans import landing, storage
from glowpairs.schemas import REVIEW_SCHEMA
from glowpairs.streaming import reviews as srev

FILLER = " ".join(f"w{i}" for i in range(20))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_answers_are_checked_against_the_reviews_of_their_product(spark):
    clean = spark.createDataFrame(
        [("P", "soft and light cream", 4.0), ("P", "too greasy", 3.0), ("Q", "soft and light cream", 1.0)],
        "product_id string, clean_text string, rating float")
    outputs = [("P", "Rated 3.5 out of 5 across 2 reviews. “soft  and\nlight...” “Too greasy” “ ”"),
               ("P", "3.5/5, and again 3.5/5"), ("P", "3.6/5 across 99999999999999999999 reviews"), ("P", None),
               ("R", "1.0/5 across 0 reviews “soft”")]
    pairs = spark.createDataFrame(outputs, "product_id string, output string")
    assert rows(audit.audit_answers(pairs, clean)) == sorted([
        ("P", "rating", "3.5", 2, 2, None, True), ("P", "rating", "3.6", 1, 2, None, False),
        ("P", "review_count", "2", 1, 2, None, True), ("P", "review_count", "9" * 20, 1, 2, None, False),
        ("P", "quote", "soft and light", 1, 2, 1, True), ("P", "quote", "Too greasy", 1, 2, 0, False),
        ("R", "rating", "1.0", 1, 0, None, False), ("R", "review_count", "0", 1, 0, None, False),
        ("R", "quote", "soft", 1, 0, 0, False)], key=repr)


def test_the_ratings_and_counts_of_built_answers_hold(spark):
    reviews = spark.createDataFrame(
        [(float(rating), "t", f"{FILLER} review {i}", "[]", p, p, None, i, i, True)
         for p, rating in (("P", 5), ("Q", 3), ("R", 1)) for i in range(5 + rating)], REVIEW_SCHEMA)
    clean = clean_reviews(reviews)
    found = rows(audit.audit_answers(bd.build_dataset(reviews), clean, audit.BUILD_CLAIM_PATTERNS))
    assert [(r[0], r[1], r[2], r[6]) for r in found] == [
        ("P", "rating", "5.0", True), ("P", "review_count", "10", True), ("Q", "rating", "3.0", True),
        ("Q", "review_count", "8", True), ("R", "rating", "1.0", True), ("R", "review_count", "6", True)]


def test_missing_products_name_the_first_step_that_loses_them(spark):
    reviews = spark.createDataFrame(
        [("A", "A", "x"), ("A", "A", "x"), ("B", "B", "x"), ("C", "C", "x"), ("D", "D", "x"), ("E", "E", "x"),
         ("v", None, "v"), ("v", "Z", "Z"), ("v", "Y", "Y"), (None, None, None), ("", "", "")],
        "asin string, parent_asin string, unused string").withColumn(
        "product_id", F.when(F.col("parent_asin") != "", F.col("parent_asin")).otherwise(F.col("asin")))
    clean = spark.createDataFrame([(p,) for p in "AAAAABCDEEEEEv"], "product_id string")
    catalog = spark.createDataFrame(
        [("A", "Face cream", None), ("A", None, None), ("B", "Lip gloss", None), ("C", "", "[]"),
         ("D", "Hammer", "[]"), ("E", "Hammer", '["Beauty"]'), (None, "Soap", None)],
        "parent_asin string, title string, categories string")
    got = audit.explain_missing_products(reviews, clean, catalog)
    assert rows(got) == sorted([
        ("A", 2, 5, "in_dataset", None), ("B", 1, 1, "few_reviews", None), ("C", 1, 1, "no_title", None),
        ("D", 1, 1, "off_domain", None), ("E", 1, 5, "in_dataset", None), ("v", 1, 1, "not_listed", "Y"),
        ("Y", 1, 0, "no_usable_review", None), ("Z", 1, 0, "no_usable_review", None)], key=repr)


def test_questions_get_the_most_praised_products(spark):
    usable = spark.createDataFrame(
        [("P", "for oily skin, vegan", 5.0), ("P", "for oily skin, vegan", 1.0), ("P", "fine", 4.0),
         ("Q", "oily skin helped", 3.0), ("Q", "oily skin helped", 4.0), ("Q", "more oily skin", 5.0),
         ("R", "oily skin", 2.0), ("R", "oily skin", None), ("unlisted", "oily skin", 5.0)],
        "product_id string, clean_text string, rating float")
    catalog = spark.createDataFrame([(p, f"Title {p}") for p in "PQR"], "product_id string, product_title string")
    questions = spark.createDataFrame(
        [(1, "oily", "what helps?"), (2, None, "Something VEGAN for Oily Skin"), (3, None, None), (4, "dry", "")],
        "question_id long, skin_type string, question string")
    assert rows(recommend.recommend_products(questions, usable, catalog)) == [
        (1, 1, "oily", None, "Q", "Title Q", 2), (1, 2, "oily", None, "P", "Title P", 1),
        (2, 1, "oily", "natural", "P", "Title P", 1),
        (3, 1, None, None, "P", "Title P", 2), (3, 2, None, None, "Q", "Title Q", 2)]


def test_report_lists_absent_types_and_keeps_null_budgets(spark):
    pairs = spark.createDataFrame(
        [("specific_reasoned_qa", "train", "dry", None, "a b"), ("specific_reasoned_qa", "test", None, "low", None)],
        "type string, split string, skin_type string, budget string, output string")
    profiles = spark.createDataFrame([(4.0, 5, 50)], "avg_rating double, review_count long, verified_pct int")
    got = {(r.report, r.item): r for r in dataset_report(pairs, profiles).collect()}
    assert (got["type", "user_aware_recommendation"].pairs, got["type", "specific_reasoned_qa"].pct) == (0, 100.0)
    assert [got["split", s].pct for s in ("train", "val", "test")] == [50.0, 0.0, 50.0]
    assert got["budget", None].pairs == 1 and got["budget", "low"].pct is None
    assert [k for k in got if k[0] == "skin_type"] == [("skin_type", "dry")]
    assert (got["rating", "20"].products, got["rating", "20"].center, got["rating", "20"].pairs) == (1, 4.0, None)
    assert sum(r.pairs for (report, _), r in got.items() if report == "output_words") == 1


def test_feed_landing_loads_a_redelivered_line_once(spark):
    """The broken and mistyped lines are made up for this test."""
    good, bad = json.dumps({"rating": 4.0, "asin": "A"}), '{"rating": "five"}'
    lines = spark.createDataFrame(
        [(1, "reviews", "r.jsonl", 1, good), (2, "reviews", "r_retry.jsonl", 1, "﻿" + good),
         (3, "reviews", "r.jsonl", 2, bad), (4, "reviews", "r_retry.jsonl", 2, good),
         (5, "reviews", "r.jsonl", 3, '{"rating":'), (6, "reviews", "r.jsonl", 4, " "),
         (7, "meta", "m.jsonl", 1, '{"title": "Soap"}')],
        "line_id long, feed string, file_name string, line_no long, line string")
    out = storage.scratch_path(spark, "t-landing")
    for _ in range(2):
        assert rows(landing.load_raw_feeds(lines, out)) == sorted([
            ("reviews", "r.jsonl", 1, 2, 2, 2, "loaded"), ("reviews", "r.jsonl", 2, 2, 1, 4, "loaded"),
            ("reviews", "r.jsonl", 3, 1, 0, None, "quarantined"), ("reviews", "r.jsonl", 4, 1, 0, None, "blank"),
            ("meta", "m.jsonl", 1, 1, 1, 7, "loaded")], key=repr)
        raw = spark.read.parquet(f"{out}/raw_reviews")
        assert rows(raw.select("line_id", "rating", "asin")) == [(2, 4.0, "A"), (4, 4.0, "A")]
        assert rows(spark.read.parquet(f"{out}/raw_catalog").select("title")) == [("Soap",)]
        assert rows(spark.read.parquet(f"{out}/quarantine").select("line_id", "file_name", "line_no", "line")) == [
            (3, "r.jsonl", 2, bad), (5, "r.jsonl", 3, '{"rating":')]
    landing.validate_feeds(lines, out)
    assert {r.line_id for r in spark.read.parquet(f"{out}/quarantine").collect()} >= {3, 5, 6}


def test_dedup_sorts_no_review_text(spark):
    reviews = spark.createDataFrame([("P", "a", 1), ("P", "a", 2), ("P", "b", 0), ("Q", "a", 0)],
                                    "product_id string, clean_text string, helpful_vote int")
    kept = dedup_reviews(reviews)
    assert rows(kept) == [("P", "a", 2), ("P", "b", 0), ("Q", "a", 0)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    keys = plan[plan.index("Aggregate ["):].split("]")[0]
    assert "clean_text" not in keys


@pytest.mark.parametrize("compact_every", [2, 50])
def test_profile_changes_add_up_over_batches_and_replays(spark, compact_every):
    table = storage.scratch_path(spark, "t-profiles")
    day = lambda n: dt.datetime(2024, 1, n)
    batches = [[("P", 5.0, True, day(1)), ("P", 1.0, False, day(3))], [("Q", 3.0, True, day(2))],
               [("P", 3.0, True, day(2))]]
    for batch_id in (0, 1, 1, 2, 2):  # a batch written twice is a replay after a restart
        accepted = spark.createDataFrame(
            batches[batch_id], "product_id string, rating float, verified_purchase boolean, arrived_at timestamp")
        srev.upsert_profiles(spark, accepted, batch_id, table, compact_every)
    assert rows(srev.read_profiles(spark, table)) == [
        ("P", 3, 2, 1, 1, 3.0, day(3)), ("Q", 1, 1, 0, 0, 3.0, day(2))]
