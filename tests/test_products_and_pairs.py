"""Roll-up, quotes, context, template variants, pair laws and splits."""

import hashlib

import pytest
from pyspark.sql import functions as F

from glowpairs.operators import pairs as pr
from glowpairs.plans.build import profiles_from_clean
from glowpairs.operators import profile as pf
from glowpairs.operators import split as sp
from glowpairs.operators import tagging as tg
from glowpairs.plans import build as bd

LONG = " ".join(f"word{i}" for i in range(25))


def _reviews(spark, rows):
    """rows: (product_id, clean_text, rating, helpful_vote, verified)"""
    df = spark.createDataFrame(rows, "product_id string, clean_text string, rating float, "
                                     "helpful_vote int, verified_purchase boolean")
    return tg.tag_reviews(df.withColumn("word_count", F.size(F.split("clean_text", " "))))


def test_counts_percentages_and_min_reviews(spark):
    rows = [("P", f"{LONG} {i}", float(r), 0, i < 2) for i, r in enumerate([5, 4, 3, 2, 1])]
    rows += [("Q", f"{LONG} q{i}", 5.0, 0, True) for i in range(4)]
    prof = pf.product_percentages(pf.filter_min_reviews(pf.aggregate_products(_reviews(spark, rows))))
    out = {r.product_id: r for r in prof.collect()}
    assert list(out) == ["P"]
    p = out["P"]
    assert (p.review_count, p.verified_count, p.pos_count, p.neg_count) == (5, 2, 2, 2)
    assert (p.verified_pct, p.pos_pct, p.pos_pct_rounded) == (40, 40, 40)


def test_percentage_rounding(spark):
    df = spark.createDataFrame([(2, 3), (29, 100), (1, 8)], "pos_count long, review_count long")
    df = df.withColumn("verified_count", F.col("pos_count"))
    got = [(r.pos_pct, r.pos_pct_rounded) for r in pf.product_percentages(df).collect()]
    assert got == [(66, 67), (28, 29), (12, 12)]


def test_votes(spark):
    rows = [("P", "dry skin here " + LONG, 5.0, 0, True), ("P", LONG + " x", 5.0, 0, True),
            ("Q", LONG + " y", 5.0, 0, True)]
    t = _reviews(spark, rows)
    sk = {r.product_id: (r.skin_type, r.skin_type_votes) for r in pf.vote_skin_type(t).collect()}
    assert sk == {"P": ("dry", 1), "Q": (None, 0)}
    co = {r.product_id: (r.concern, r.concern_votes) for r in pf.vote_concern(t).collect()}
    assert co == {"P": ("hydration", 1), "Q": (None, 0)}


def test_clean_positives_prefers_unblocked(spark):
    rows = [("P", f"whatever {LONG} {i}", 5.0, 9, True) for i in range(3)]
    rows += [("P", f"lovely {LONG}", 5.0, 1, True)]
    rows += [("Q", f"whatever {LONG} {i}", 5.0, i, True) for i in range(2)]
    t = _reviews(spark, rows)
    got = {(r.product_id, r.rank): (r.helpful_vote, r.blocked) for r in pf.select_clean_positives(t).collect()}
    assert got == {("P", 1): (1, False), ("Q", 1): (1, True), ("Q", 2): (0, True)}
    stats = {r.product_id: r.top_pos for r in pf.product_stats(t).collect()}
    assert stats["P"] == f"lovely {LONG}" and stats["Q"].startswith("whatever")


def test_rank_quotes_top3(spark):
    rows = [("P", f"{LONG} {i}", 5.0, i, True) for i in range(5)] + [("P", f"{LONG} n", 1.0, 2, False),
                                                                    ("P", "too short", 1.0, 9, False)]
    got = [(r.polarity, r.rank, r.helpful_vote) for r in
           pf.rank_quotes(_reviews(spark, rows)).orderBy("polarity", "rank").collect()]
    assert got == [("negative", 1, 2), ("positive", 1, 4), ("positive", 2, 3), ("positive", 3, 2)]


def _profile(spark, pid, ratings):
    rows = [(pid, f"{LONG} {i}", float(r), 0, True) for i, r in enumerate(ratings)]
    return bd.profiles_from_clean(
        spark.createDataFrame(rows, "product_id string, clean_text string, rating float, "
                                    "helpful_vote int, verified_purchase boolean")
        .withColumn("word_count", F.lit(26)), None)


def test_rating_rounding_and_bands(spark):
    # sums 59, 79, 87, 89 over 20 reviews: means 2.95, 3.95, 4.35, 4.45
    for total, want, band in ((59, 3.0, "mixed"), (79, 4.0, "positive"), (87, 4.3, "positive"),
                              (89, 4.5, "positive")):
        base = total // 20
        extra = total - base * 20
        ratings = [base + 1] * extra + [base] * (20 - extra)
        ctx = pr.classify_sentiment(pr.product_context(_profile(spark, "P", ratings))).first()
        assert (ctx.rating, ctx.band) == (want, band)


def test_template_variants():
    def variant(pid, salt, n):
        return int(hashlib.md5((pid + salt).encode()).hexdigest(), 16) % n
    expected = {"P1": (0, 2, 2), "P2": (2, 2, 0), "P3": (3, 2, 2), "B00005A441": (3, 2, 0)}
    for pid, want in expected.items():
        assert (variant(pid, "rec", 4), variant(pid, "sum", 3), variant(pid, "spec", 3)) == want


def test_template_variants_in_spark(spark):
    df = spark.createDataFrame([(p,) for p in ("P1", "P2", "P3", "B00005A441")], "product_id string")
    got = [(r.rec_variant, r.sum_variant, r.spec_variant) for r in pr.pick_templates(df).collect()]
    assert got == [(0, 2, 2), (2, 2, 0), (3, 2, 2), (3, 2, 0)]


def test_all_mixed_ratings_give_no_summary(spark):
    pairs = pr.generate_pairs(_profile(spark, "P", [3] * 5)).collect()
    assert sorted(p.type for p in pairs) == ["specific_reasoned_qa", "user_aware_recommendation"]
    assert all(p.input == "" and p.skin_type is None and p.budget == "unknown" for p in pairs)


def test_pair_layouts(spark):
    prof = _profile(spark, "P", [5, 5, 5, 4, 1])
    pairs = {p.type: p for p in pr.generate_pairs(prof).collect()}
    assert len(pairs) == 3
    s = pairs["reasoned_sentiment_summary"].output
    assert "\n\n" in s and "80% of the reviews" in s
    rec = pairs["user_aware_recommendation"].output
    assert rec.startswith("Unknown Product") and "4.0 of 5" in rec and "listed price" not in rec
    assert "word0 word1" in rec


@pytest.mark.parametrize("ratings, recommendation, specific", [
    ([5, 5, 5, 4, 1], ["earns a yes", "good0", "4.0 of 5 after 5", "caveat"], ["yes", "good0", "Still"]),
    ([5, 5, 3, 1, 1], ["a maybe", "3.0 of 5 after 5", "good0", "bad0", "tip"], ["perhaps", "3.0 of 5", "bad0", "tip"]),
    ([5, 1, 1, 1, 1], ["a no", "1.8 of 5 after 5", "bad0", "Other products", "return"],
     ["rather no", "1.8 of 5", "bad0", "return"])])
def test_answers_hold_their_parts_in_order(spark, ratings, recommendation, specific):
    text = lambda r: " ".join(f"{'good' if r > 3 else 'bad' if r < 3 else 'so'}{i}" for i in range(50))
    rows = [("P", text(r), 50, float(r), 1, True) for r in ratings]
    clean = spark.createDataFrame(rows, "product_id string, clean_text string, word_count int, rating float, "
                                        "helpful_vote int, verified_purchase boolean")
    pairs = {p.type: p for p in pr.generate_pairs(profiles_from_clean(clean, None)).collect()}
    summary = ["Unknown Product", f"{sum(ratings) / 5} of 5, 5 reviews, 100%", "For:", "good0", "Against:", "bad0",
               "% of the reviews", "The numbers"]
    for kind, parts in (("user_aware_recommendation", ["Unknown Product", *recommendation]),
                        ("specific_reasoned_qa", ["Unknown Product", *specific]),
                        ("reasoned_sentiment_summary", summary)):
        places = [pairs[kind].output.find(x) for x in parts]
        assert -1 not in places and places == sorted(places), (kind, pairs[kind].output)
        assert "Unknown Product" in pairs[kind].instruction and "{" not in pairs[kind].output


def test_split_rule_and_selection(spark):
    df = spark.createDataFrame([("P1",), ("P3",)], "product_id string")
    got = [(r[0], r[1]) for r in df.select(sp.split_bucket(F.col("product_id")),
                                           sp.split_expr(F.col("product_id"))).collect()]
    assert got == [(9480, "test"), (3545, "train")]
    ids = spark.range(3000).select(F.concat(F.lit("X"), F.col("id").cast("string")).alias("product_id"))
    a = sp.split_by_product(ids).collect()
    b = sp.split_by_product(ids.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    shares = {s: sum(1 for r in a if r.split == s) / len(a) for s in ("train", "val", "test")}
    assert abs(shares["train"] - 0.8) < 0.03 and abs(shares["val"] - 0.1) < 0.02


def test_select_split_partitions_rows(spark):
    pairs = spark.createDataFrame([(f"P{i % 50}", str(i)) for i in range(400)], "product_id string, output string")
    parts = [sp.select_split(pairs, s).count() for s in ("train", "val", "test")]
    assert sum(parts) == 400
    assignment = sp.split_by_product(pairs)
    assert [sp.select_split(pairs, s, assignment).count() for s in ("train", "val", "test")] == parts
