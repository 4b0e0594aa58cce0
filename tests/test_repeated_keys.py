"""Made-up feed lines that repeat a key or only look like one object, in files, tables and the stream."""

import pytest

from glowpairs.sources import feeds
from glowpairs.streaming.feed import split_feed_batch

LINES = {
    '{"rating":1,"rating":2}': 2.0, '{"rating":3,"title":{"a":1,"a":2}}': 3.0, '{"rating":"x","rating":4}': 4.0, ' {"rating":5}\t': 5.0,
    '{"rating":1}{"rating":2}': None, '{"rating":1} x': None, '{"rating":1}]': None, '{"rating":1}}': None, '{"rating":': None,
    '{"rating":1},{"rating":2}': None, '{"rating":1}],"v":[{"rating":2}': None, '{"rating":1},"w":{"rating":2}': None,
    "{'rating':1}": None, '"{"': None, "[1]": None, "null": None,
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "reviews", "f", i, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no long, line string")


def test_files_and_tables(spark, lines, tmp_path):
    want = dict(enumerate(LINES.values()))
    assert {r.line_id: r.rating for r in feeds.parse_review_lines(lines).collect()} == want
    lines.select("line").coalesce(1).write.text(str(tmp_path / "feed"))
    read = sorted((r.rating for r in feeds.read_reviews(spark, str(tmp_path / "feed")).collect()), key=str)
    assert read == sorted(want.values(), key=str)


def test_judgment_and_stream(lines):
    good = [i for i, rating in enumerate(LINES.values()) if rating]
    judged = feeds.validate_feed_lines(lines).where("parsed").collect()
    assert sorted(r.line_id for r in judged) == good and all(r.ok for r in judged)
    ok, bad = split_feed_batch(lines)
    assert {r.line_id: r.rating for r in ok.collect()} == {i: list(LINES.values())[i] for i in good}
    assert bad.count() == len(LINES) - len(good)


def test_a_string_in_a_number_field_is_bad(spark):
    rows = [(1, "reviews", '{"rating":"five","helpful_vote":"3","verified_purchase":"yes","timestamp":null,"x":1,"x":2}'),
            (2, "reviews", '{"rating":"NaN","title":7,"images":[1]}')]
    got = {r.line_id: r for r in feeds.validate_feed_lines(spark.createDataFrame(rows, "line_id long, feed string, line string")).collect()}
    assert (got[1].bad_fields, got[1].unknown_fields) == (["rating", "helpful_vote", "verified_purchase"], ["x"])
    assert (got[2].bad_fields, got[2].ok) == (["rating"], False)
