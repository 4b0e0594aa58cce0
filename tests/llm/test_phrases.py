"""Phrase mining against counting every phrase in Python, on texts made for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from glowpairs.llm import phrases


def restated(rows, min_count, longest, top, absorbed=50):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = tuple(re.findall(r"[^ \t]+", piece))
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in good.items():
            within = max((b for q, b in good.items() if len(q) > len(p)
                          and any(q[i:i + len(p)] == p for i in range(len(q)))), default=0)
            if 100 * within < absorbed * a or not within:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["New", "york", "é", "É", "a b", "x", "of", "the", " ", *"bcdefghij"]
    def text():
        parts = pick.choices(words, weights=range(len(words), 0, -1), k=pick.randint(0, 60))
        return "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\r\n", "\x1c "]) for w in parts)
    some = [(pick.choice(["en", "en", "fr", None]), text()) for _ in range(150)]
    return [("en", None), (None, ""), ("de", "one"), ("en", "New York City\n" * 30), *some, *some[:20]]


@pytest.mark.parametrize("sample, bits, longest", [(0.2, 20, 3), (0.01, 12, 4), (1.0, 20, 2)])
def test_phrases_equal_a_full_count_whatever_the_sample(spark, rows, sample, bits, longest):
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n int, phrase string")
    found = phrases.collocations(docs, longest=longest, top=40, sample=sample, filter_bits=bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == restated(rows, 10, longest, 40)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).isEmpty()
