"""I-Match fingerprints, on texts made for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from glowpairs.llm import imatch

pick = random.Random(11)
WORDS = ["".join(pick.choices("abcdefgé", k=5)) for _ in range(3000)]


def prose(n):
    return " ".join(pick.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def prints(spark):
    """Fingerprints of texts by name, with a lexicon of 300 texts."""
    base = prose(200)
    half = " ".join(base.split()[:100]) + " " + prose(100)
    texts = {"base": base, "copy": base, "upper": base.upper(), "half": half, "other": prose(200), "null": None, "empty": "",
             "marks": "?!", "unknown": "zz yy", "unknown again": "yy, ZZ", "long": prose(20_000)}
    corpus = spark.createDataFrame([(t,) for t in [*texts.values(), *(prose(200) for _ in range(300))]], "text string")
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "name string, text string, _terms_fingerprint string, code int")
    lexicon = imatch.band_lexicon(corpus, min_idf=1.0, max_idf=5.0)
    out = imatch.add_fingerprint(docs, lexicon)
    assert out.columns == [*docs.columns, "fingerprint"]
    return {r.name: r.fingerprint for r in out.collect()}


def test_equal_terms_have_equal_fingerprints(prints):
    assert all(len(p) == imatch.SUBSETS * imatch.DIGITS for p in prints.values())
    assert prints["base"] == prints["copy"] == prints["upper"]
    assert prints["null"] == prints["empty"] != prints["marks"]
    assert prints["unknown"] == prints["unknown again"]


def test_likeness_follows_the_shared_part(spark, prints):
    a = spark.createDataFrame([(prints["base"], prints[k], k) for k in ("copy", "half", "other", "empty")], "a string, b string, k string")
    near = {k: n for k, n in a.select("k", imatch.likeness(F.col("a"), F.col("b"))).collect()}
    assert near["copy"] == 1 and near["empty"] == 0
    assert near["other"] < near["half"] < 1


def test_lexicon_has_the_terms_of_the_band(spark):
    texts = ["a b", "a b", "A c", "a d d d", None, "a, b", "a", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = Counter(w for t in texts if t for w in set(t.lower().replace(",", "").split()))
    lexicon = imatch.band_lexicon(docs, min_idf=0.5, max_idf=1.5)
    codes = {r[0] for r in docs.select(F.explode(lexicon)).where("col <> ''").distinct().collect()}
    wanted = [w for w, n in counts.items() if 8 * 2.718281828 ** -1.5 <= n <= 8 * 2.718281828 ** -0.5]
    assert wanted == ["b"]
    assert codes == {str(r[0]) for r in spark.createDataFrame([(w,) for w in wanted], "w string").select(F.xxhash64("w")).collect()}
