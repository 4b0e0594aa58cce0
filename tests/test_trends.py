"""Rating shifts and reviewer counts against plain restatements, on made-up reviews and a given table."""

import datetime as dt
import os
import random
from collections import defaultdict
from statistics import fmean, pvariance

import pytest

from glowpairs.operators import trends
from glowpairs.plans import tables as t

SCHEMA = "parent_asin string, asin string, user_id string, timestamp long, rating float"
DAY = trends.DAY_MS


@pytest.fixture(scope="module")
def reviews():
    pick = random.Random(1)
    rows = [("drop", None, f"u{i}", 10 * DAY + i * DAY // 3, 5.0 if i < 60 else 2.0) for i in range(90)]
    rows += [("same", None, f"u{i}", i * DAY, 4.3) for i in range(30)] + [("few", None, f"u{i}", i * DAY, i % 5 + 1.0) for i in range(9)]
    rows += [(pick.choice(["a", "b", "", None]), pick.choice(["c", "", None]), pick.choice(["u", "v", None]),
              pick.choice([None, pick.randint(-5 * DAY, 40 * DAY)]), pick.choice([None, 0.0, 1.0, 2.5, 5.0, 6.0])) for _ in range(500)]
    return rows + rows[:200]


def test_rating_shifts_equal_trying_every_day(spark, reviews):
    given = defaultdict(set)
    for parent, asin, user, ms, rating in reviews:
        product = parent or asin
        if product and ms is not None and rating and 1 <= rating <= 5:
            given[product].add((user, ms, rating))
    want = {}
    for product, rows in given.items():
        ratings = [r for *_, r in rows]
        for day in {ms // DAY for _, ms, _ in rows}:
            before, after = [r for _, ms, r in rows if ms // DAY < day], [r for _, ms, r in rows if ms // DAY >= day]
            if min(len(before), len(after)) >= 5 and len(set(ratings)) > 1:
                a, b = fmean(before), fmean(after)
                strength = len(before) * len(after) / len(rows) * (a - b) ** 2 / pvariance(ratings)
                want[product] = max(want.get(product, (0,)), (strength, -day, len(rows), a, b))
    got = {r.product_id: r for r in trends.find_rating_shifts(spark.createDataFrame(reviews, SCHEMA)).collect()}
    assert got.keys() == want.keys() and {"same", "few"}.isdisjoint(got)
    for product, (strength, day, n, before, after) in want.items():
        r = got[product]
        assert (r.ratings, r.shift_day) == (n, dt.date(1970, 1, 1) + dt.timedelta(days=-day))
        assert (r.mean_before, r.mean_after, r.strength) == pytest.approx((before, after, strength), abs=1e-9)
    assert got["drop"].shift_day == dt.date(1970, 1, 31)


def test_reviewer_counts_stay_within_the_stated_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    people = defaultdict(lambda: defaultdict(set))
    for r in t.raw_reviews(spark, base).select("parent_asin", "asin", "user_id", "timestamp").collect():
        product = r.parent_asin or r.asin
        if product and r.user_id is not None and r.timestamp is not None:
            day = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.timestamp)
            for key in (product, None):
                people[key][day.year * 12 + day.month - 1].add(r.user_id)
    want = {(p, dt.date(m // 12, m % 12 + 1, 1)): len(set().union(*(months.get(k, ()) for k in range(m - 11, m + 1))))
            for p, months in people.items() for m in months}
    got = {(r.product_id, r.month): r.reviewers for r in t.count_reviewers(spark, base).collect()}
    assert got.keys() == want.keys()
    off = [(abs(got[k] - n), n) for k, n in want.items()]
    assert all(d <= max(2, n * 0.1) for d, n in off)
    assert sum(d <= max(1, n * 0.05) for d, n in off) >= 0.95 * len(off)
