"""Feed parsing and validation, split folders, the training gate, tokens and histograms."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from glowpairs.operators import reports as rp
from glowpairs.sources import feeds

# Raw feed lines made up for the tests: good, mistyped, truncated, trailing text, blank.
LINES = [
    '{"rating": 5, "title": "t", "helpful_vote": 3, "verified_purchase": true, "images": []}',
    '{"rating": "five", "helpful_vote": "3", "verified_purchase": "yes", "timestamp": "2020-01-01"}',
    '{"rating": 4.5, "title": "trunc',
    '{"rating": 4.0} trailing',
    '  {"rating": 1, "extra_key": 1, "Rating": 2}  ',
    "",
    "   ",
]


def _lines(spark, feed="reviews"):
    return spark.createDataFrame([(i, feed, "f.jsonl", i + 1, line) for i, line in enumerate(LINES)],
                                 "line_id long, feed string, file_name string, line_no long, line string")


def test_parse_review_lines(spark):
    rows = {r.line_id: r for r in feeds.parse_review_lines(_lines(spark)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert rows[0].rating == 5.0 and rows[0].images == "[]" and rows[0].helpful_vote == 3
    assert rows[1].rating is None and rows[1].helpful_vote is None and rows[1].timestamp is None
    assert all(getattr(rows[i], f) is None for i in (2, 3) for f in ("rating", "title"))
    assert rows[4].rating == 1.0


def test_validate_lines(spark):
    out = {r.line_id: r for r in feeds.validate_feed_lines(_lines(spark)).collect()}
    assert len(out) == len(LINES)
    assert out[0].ok and out[0].parsed
    assert out[1].parsed and not out[1].ok
    assert out[1].bad_fields == ["rating", "timestamp", "helpful_vote", "verified_purchase"]
    assert not out[2].parsed and not out[3].parsed and not out[5].parsed
    assert out[4].ok and out[4].unknown_fields == ["extra_key", "Rating"]


def test_quarantine_report_matches_line_judgments(spark):
    # two made-up review files and one catalog file; the second review file repeats lines
    rows = [(i, "reviews", "a.jsonl", i + 1, line) for i, line in enumerate(LINES)]
    rows += [(100 + i, "reviews", "b.jsonl", i + 1, line)
             for i, line in enumerate([LINES[1], LINES[1], '{"rating": "x"}', LINES[0]])]
    rows += [(200, "meta", "m.jsonl", 1, '{"title": "t", "rating_number": "many"}'),
             (201, "meta", "m.jsonl", 2, '{"title": "u"}')]
    df = spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no long, "
                                     "line string")
    judged = {r.line_id: r for r in feeds.validate_feed_lines(df).collect()}
    want = {}
    for line_id, feed, name, _, line in rows:
        j, blank = judged[line_id], line.strip() == ""
        w = want.setdefault((feed, name), {"read": 0, "blank": 0, "ok": 0, "bad": 0, "unparsed": 0,
                                           "unknown": 0, "fields": {}})
        w["read"] += 1
        w["blank"] += blank
        w["ok"] += j.ok
        w["bad"] += (not blank) and not j.ok
        w["unparsed"] += (not blank) and not j.parsed
        w["unknown"] += len(j.unknown_fields) > 0
        for f in j.bad_fields:
            w["fields"][f] = w["fields"].get(f, 0) + 1
    got = {(r.feed, r.file_name): r for r in feeds.quarantine_report(df).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        r = got[key]
        assert (r.lines_read, r.blank_lines, r.lines_ok, r.lines_quarantined, r.lines_unparsed,
                r.lines_with_unknown_keys) == (w["read"], w["blank"], w["ok"], w["bad"],
                                               w["unparsed"], w["unknown"])
        ranked = sorted(w["fields"].items(), key=lambda kv: (-kv[1], kv[0]))
        assert [(e.field, e.lines) for e in r.bad_fields] == ranked
        assert r.lines_read == r.blank_lines + r.lines_ok + r.lines_quarantined
    assert [(e.field, e.lines) for e in got[("reviews", "b.jsonl")].bad_fields][0] == ("rating", 3)
    assert got[("meta", "m.jsonl")].lines_quarantined == 1


def test_catalog_reader_keeps_json_text(spark, tmp_path):
    path = tmp_path / "meta.jsonl"
    path.write_text(json.dumps({"parent_asin": "P", "price": 12.50, "categories": [],
                                "details": {"a": 1}, "rating_number": "many"}) + "\n{broken\n")
    rows = feeds.read_catalog(spark, str(path)).collect()
    assert rows[0].price == "12.5" and rows[0].categories == "[]" and rows[0].rating_number is None
    assert json.loads(rows[0].details) == {"a": 1}
    assert all(v is None for v in rows[1])
    assert feeds.read_catalog(spark, str(tmp_path / "missing")) is None


def _pairs(spark):
    rows = [("train", "q é", "", "a\n“b”", "specific_reasoned_qa", None, "spf", "low", "P1", None),
            ("val", None, "", "x", "user_aware_recommendation", "dry", "natural", "mid", "P2", "t"),
            ("train", "q é", "", "a\n“b”", "specific_reasoned_qa", None, "spf", "low", "P1", None)]
    return spark.createDataFrame(rows, "split string, instruction string, input string, output string, "
                                       "type string, skin_type string, problem string, budget string, "
                                       "product_id string, text string")


def _passing_pairs(spark, n, split="train"):
    """Made-up pairs that pass the training gate."""
    return spark.range(n).select(
        F.lit(split).alias("split"), F.lit("Is it good for dry skin?").alias("instruction"), F.lit("").alias("input"),
        F.concat(F.lit("This serum is gentle on dry skin, says buyer "), "id").alias("output"),
        *[F.lit(x).alias(x) for x in ("type", "skin_type", "problem", "budget", "product_id", "text")])


def test_files_and_tables_are_parsed_alike(spark, tmp_path):
    lines = ['{"rating": 4.0, "title": "a"}', ' {"rating": "NaN", "title": "b"} ', '{"rating": "Infinity", "title": "c"}',
             '{"rating": 1.0, "title": "d"} trailing', '{"rating": 1}] junk', '{"rating": 1}} junk', '[{"rating": 1}, {"rating": 2}]',
             '{"rating": 1} {"rating": 2}', "", "{"]
    want = [(4.0, "a"), (None, "b"), (None, "c")] + [(None, None)] * 6
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    key = lambda r: str(r)
    table = feeds.parse_review_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    for df in (feeds.read_reviews(spark, str(tmp_path / "feed.jsonl")), table):
        assert sorted([(r.rating, r.title) for r in df.collect()], key=key) == sorted(want, key=key)


def test_capped_reviews_come_in_order_with_nulls_last(spark):
    from glowpairs.operators.reviews import cap_reviews
    df = spark.createDataFrame([(None,), (3,), (1,), (2,)], "n int")
    assert [r.n for r in cap_reviews(df, 3, ["n"]).collect()] == [1, 2, 3]
    assert cap_reviews(df, None).count() == 4


def test_histogram_matches_numpy(spark):
    vals = [1.0, 1.5, 2.0, 2.0, 3.7, 5.0, 4.99]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    hist, _ = rp.histogram(df, "v", 40)
    counts, edges = np.histogram(vals, bins=40)
    got = hist.collect()
    assert [r["count"] for r in got] == list(counts)
    assert np.allclose([r.lo for r in got], edges[:-1]) and np.isclose(got[-1].hi, edges[-1])
    const, _ = rp.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 40)
    c2, e2 = np.histogram([2.0, 2.0], bins=40)
    assert [r["count"] for r in const.collect()] == list(c2)
    empty, _ = rp.histogram(spark.createDataFrame([], "v double"), "v", 40)
    assert empty.count() == 0


def test_answer_words_and_median(spark):
    df = spark.createDataFrame([("a\n\nb c",), ("",), ("x  y",), (None,)], "output string")
    words = [r[0] for r in df.where("output is not null").select(rp.answer_words(F.col("output"))).collect()]
    assert words == [2, 1, 3]
    med = rp.approx_output_length_median(df).first()
    assert med.n == 3 and med.median_words == 2.0
