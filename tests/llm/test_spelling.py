"""Spelling variants against a comparison of all words with all others, on texts made for the test."""

import random
import re
from collections import Counter

import pytest

from glowpairs.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def restated(texts, min_letters, min_count, ratio=2):
    fold = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= min_letters and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def result(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["".join(pick.choices("abÉé", k=pick.randint(1, 8))) for _ in range(400)]
    words += ["ab" * 1500, "ab" * 1500 + "a", "ab" * 700 + "b" + "ab" * 800]
    texts = [" ".join(pick.choices(words, weights=range(len(words)), k=pick.randint(0, 400))) for _ in range(20)]
    return [None, "", "12 -- ×", "Aaaa aaaa, aaaaa AAAAA aaaaa", *texts, *texts[:3], " ".join(words)]


@pytest.mark.parametrize("min_letters, min_count", [(1, 1), (5, 3)])
def test_variants_equal_a_comparison_of_all_words(spark, texts, min_letters, min_count):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = spelling.group_variants(docs, min_letters=min_letters, min_count=min_count)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result(found) == restated(texts, min_letters, min_count)


def test_crowded_groups_are_split_without_losing_or_repeating_a_pair(spark, texts):
    words = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    whole, split = (spelling.near_words(words, most_words=n) for n in (10**6, 3))
    assert result(split) == result(whole)


def test_chains_of_forms_lead_to_one_root(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    docs = spark.createDataFrame([(" ".join([w] * 3 * 2**i),) for i, w in enumerate(chain)], "text string")
    found = {r.word: (r.form, r.root) for r in spelling.group_variants(docs).collect()}
    assert found == {w: (v, "bbbbb") for w, v in zip(chain, [*chain[1:], None])}


def test_a_table_without_words_gives_an_empty_result(spark):
    assert result(spelling.group_variants(spark.createDataFrame([(None,), ("1",)], "text string"))) == []
