"""I-Match fingerprints: hashes of a text's terms in randomised subsets of a corpus lexicon.

Everything here is built from Spark's own functions, so it runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.layout import with_columns_once

SUBSETS = 16
DIGITS = 8
BUCKETS = 1 << 16


def _codes(text: Column) -> Column:
    """Distinct hashes of the lower-cased runs of letters and digits."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def band_lexicon(docs: DataFrame, text_col: str = "text", min_idf: float = 4.0, max_idf: float = 7.0) -> Column:
    """The terms whose inverse document frequency lies in a band, as a constant for `add_fingerprint`.

    The inverse document frequency is ln(documents / documents with the term), counted over all
    texts. Lower values are words that any text may have, higher ones mostly slips and names. As
    the band is relative, its size doesn't grow with the corpus: at most e^max_idf times the mean
    number of distinct terms of a text can be that frequent.
    """
    total = docs.count()
    counts = docs.select(F.explode(_codes(F.col(text_col))).alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    band = counts.where(F.col("n").between(total * math.exp(-max_idf), total * math.exp(-min_idf))).select("code")
    buckets: list[list[str]] = [[] for _ in range(BUCKETS)]
    for (code,) in band.collect():
        buckets[code & (BUCKETS - 1)].append(str(code))
    return F.split(F.lit(";".join(map(",".join, buckets))), ";")


def _signature(terms: Column, salt: Column) -> Column:
    """Hash of the terms in the narrowest lexicon subset, of those nested around `salt`, that has any.

    A subset holds the terms whose hash begins with the same bits as `salt`.
    """
    distance = lambda t: F.shiftrightunsigned(t.bitwiseXOR(salt), 33)
    size = F.pow(F.lit(2), F.length(F.bin(F.array_min(F.transform(terms, distance))))).cast("long")
    # One element, so that the size is worked out once and not for each term.
    inside = F.transform(F.array(size), lambda limit: F.xxhash64(F.filter(terms, lambda t: distance(t) < limit)))
    return F.substring(F.lpad(F.hex(inside[0]), 16, "0"), 1, DIGITS)


def add_fingerprint(docs: DataFrame, lexicon: Column, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the I-Match fingerprint of a text column: hashes of its terms in SUBSETS lexicon subsets.

    Of a text's distinct terms, those in the lexicon are kept and sorted. A fixed subset would hold
    hundreds of the terms of a long text and none of a short one. So subsets are nested around
    random points, and a text is hashed on the narrowest one in which it has a term. Texts that
    share a part of their terms then agree in about as large a part of the hashes (`likeness`).

    Equal texts have equal fingerprints. A text without a term of the lexicon is hashed on all its
    terms, one without terms on its whole text; null counts as empty.
    """
    text, terms = F.coalesce(text_col, F.lit("")), f"_terms_{out}"
    while any(name.startswith(terms) for name in docs.columns):
        terms += "_"
    bucket = lambda t: F.get(lexicon, t.bitwiseAND(F.lit(BUCKETS - 1).cast("long")).cast("int"))
    known = lambda t: F.find_in_set(t.cast("string"), bucket(t)) > 0
    every = with_columns_once(docs, {f"{terms}all": _codes(text)})
    found = with_columns_once(every, {terms: F.sort_array(F.filter(f"{terms}all", known))})
    rest = F.sort_array(F.when(F.size(f"{terms}all") > 0, F.col(f"{terms}all")).otherwise(F.array(F.xxhash64(text))))
    found = with_columns_once(found, {terms: F.when(F.size(terms) > 0, F.col(terms)).otherwise(rest)}).drop(f"{terms}all")
    parts = F.transform(F.sequence(F.lit(1), F.lit(SUBSETS)), lambda k: _signature(F.col(terms), F.xxhash64(k)))
    return with_columns_once(found, {out: F.lower(F.array_join(parts, ""))}).drop(terms)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes in two fingerprints, 0 to 1."""
    part = lambda x, k: F.substring(x, DIGITS * k + 1, DIGITS)
    equal = [F.when(part(a, k) == part(b, k), 1).otherwise(0) for k in range(SUBSETS)]
    return sum(equal[1:], equal[0]) / F.lit(float(SUBSETS))
