"""Review passages against scoring every passage for every question, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from glowpairs.operators import passages

pick = random.Random(4)
WORDS = ["Skin", "skin", "oily", "dry", "don't", "café", "2", "--", *(f"w{i}" for i in range(60))]
REVIEWS = [(pick.choice("PQR"), " ".join(pick.choices(WORDS, weights=range(len(WORDS), 0, -1), k=pick.randint(1, 70)))) for _ in range(80)]
REVIEWS += REVIEWS[:10] + [("P", "--")]
QUESTIONS = [(1, "Is it OILY, or dry?"), (2, "dry oily or: is it"), (3, None), (4, "?"), (5, "unheard of"), (6, "café don't w59 w58 w3 w1"),
             *((i, " ".join(pick.choices(WORDS, k=5))) for i in range(10, 40))]


def tokens(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


@pytest.mark.parametrize("block, cells", [(20_000, 4_000_000), (7, 50)])
def test_passages_equal_scoring_all_of_them(spark, monkeypatch, block, cells):
    monkeypatch.setattr(passages, "CELLS", cells)
    pieces = {(p, " ".join(t.split(" ")[i:i + 12])) for p, t in REVIEWS for i in range(0, len(t.split(" ")), 12)}
    counts = {x: Counter(tokens(x[1])) for x in pieces}
    mean = sum(c.total() for c in counts.values()) / len(pieces)
    holders = Counter(t for c in counts.values() for t in c)
    def score(question, c):
        return sum(math.log(1 + (len(pieces) - holders[t] + 0.5) / (holders[t] + 0.5)) * 2.2 * c[t] / (c[t] + 0.3 + 0.9 * c.total() / mean)
                   for t in set(tokens(question)) if c[t])
    found = passages.find_passages(spark.createDataFrame(QUESTIONS, "question_id long, question string"),
                                   spark.createDataFrame(REVIEWS, "product_id string, clean_text string"), k=5, words=12, block=block)
    got = {(r.question_id, r.rank): r for r in found.collect()}
    for number, question in QUESTIONS:
        best = sorted((s for c in counts.values() if (s := score(question, c)) > 0), reverse=True)[:5]
        rows = [got.pop((number, i)) for i in range(1, len(best) + 1)]
        assert [r.score for r in rows] == pytest.approx(best)
        assert [score(question, counts[r.product_id, r.passage]) for r in rows] == pytest.approx(best)
        assert len({(r.product_id, r.passage) for r in rows}) == len(rows)
    assert not got


def test_no_reviews_give_no_passages(spark):
    none = spark.createDataFrame([], "product_id string, clean_text string")
    assert passages.find_passages(spark.createDataFrame(QUESTIONS, "question_id long, question string"), none).isEmpty()


def test_long_texts_are_split_once(spark):
    reviews = spark.createDataFrame([("P", "a b c d e")], "product_id string, clean_text string")
    cut = passages.cut_passages(reviews, 2)
    assert sorted(r.passage for r in cut.collect()) == ["a b", "c d", "e"]
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
