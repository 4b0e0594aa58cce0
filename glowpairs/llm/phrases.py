"""Phrases whose words occur together more often than apart, per language."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path

#: A-Z lower-cased, tabs as spaces, and what ends a piece of text as line feeds.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\x0b\x0c\r",
                        string.ascii_lowercase.encode() + b" " + b"\n" * 9)
COUNTS = "lang string, size int, phrase string, n long"
SLICE_BYTES = 4 << 20
BITMAP = 32768


class PhraseFilter:
    """A set of phrases as bits of a fixed number. It has every phrase put in, and a few others.

    What it wrongly has costs a needless count but changes no result, so it can be sent to all
    tasks however many phrases there are.
    """

    def __init__(self, bits: np.ndarray):
        self.bits, self.shift = bits, np.uint64(64 - (len(bits) * 8).bit_length() + 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = slots(hashes, self.shift)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def slots(hashes: np.ndarray, shift: np.uint64) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)


def longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one word more."""
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + words + np.uint64(1)


def word_hashes(words: Iterable[bytes], lang: str) -> np.ndarray:
    return np.fromiter((crc32(w, crc32(lang.encode())) for w in words), np.uint64)


def _counts(texts: list[bytes], lang: str, longest: int, among: PhraseFilter | None,
            counted: PhraseFilter | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in some texts of one language whose shorter parts are `among` the given
    ones, but for those that were `counted` before."""
    data = b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ")
    tokens = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").flatten()
    tokens = tokens.filter(pc.greater(pc.binary_length(tokens), 0)).dictionary_encode()
    words, codes = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
    known = words.to_pylist()
    is_word = codes != (known.index(b"\n") if b"\n" in known else -1)

    def batch(size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([lang]).take(pa.array(np.zeros(len(n), np.int64))),
                                pa.array(np.full(len(n), size, np.int32)), phrases.cast(pa.string()), pa.array(n)],
                               names=["lang", "size", "phrase", "n"])

    if counted is None:
        n = np.bincount(codes[is_word], minlength=len(words)).astype(np.int64)
        yield batch(0, pa.array([b""]), np.array([n.sum()]))
        yield batch(1, words.filter(pa.array(n > 0)), n[n > 0])
    hashes = own = word_hashes(known, lang)[codes]
    whole = is_word
    for size in range(2, longest + 1):
        # `hashes` and `whole` are about the phrases of size - 1 words that start at each place.
        fits = whole[:-1] & is_word[size - 1:]
        for members, wanted in ((among, True), (counted, False)):
            if members is not None:
                inside = members.has(hashes)
                fits &= (inside[:-1] & inside[1:]) == wanted
        start = np.flatnonzero(fits)
        number = codes[start]
        for k in range(1, size):
            number = number * len(words) + codes[start + k]
            found, first, number, n = np.unique(number, return_index=True, return_inverse=True, return_counts=True)
        if len(start):
            parts = [words.take(pa.array(codes[start[first] + k])) for k in range(size)]
            yield batch(size, pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())), n.astype(np.int64))
        whole = whole[:-1] & is_word[size - 1:]
        hashes = longer(hashes[:-1], own[size - 1:])


def count_phrases(texts: DataFrame, longest: int, among: PhraseFilter | None = None,
                  counted: PhraseFilter | None = None) -> DataFrame:
    """`lang, size, phrase, n` over `lang, text`: how often phrases of up to `longest` words occur.

    A phrase of several words is counted only if its first and its last words, all but one, are
    `among` the given phrases, and weren't both in `counted`, if that is given. Size 0 holds the
    number of all words of a language.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((among, counted))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                held[lang].append(text.as_py())
                size += len(held[lang][-1])
                if size > SLICE_BYTES:
                    for lang, some in held.items():
                        yield from _counts(some, lang, longest, *shared.value)
                    held.clear()
                    size = 0
        for lang, some in held.items():
            yield from _counts(some, lang, longest, *shared.value)

    return texts.mapInArrow(run, COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def phrase_filter(phrases: DataFrame, bits: int) -> PhraseFilter:
    """The filter that has all phrases of `lang, phrase`. Only its bits reach the driver."""
    shift = np.uint64(64 - bits)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = []
            for lang, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                first, *rest = word_hashes(phrase.encode().split(b" "), lang)
                place.append(reduce(longer, rest, np.array([first])))
            if place:
                yield pa.record_batch([pa.array(slots(np.concatenate(place), shift) + 1)], names=["slot"])

    maps = (phrases.select("lang", "phrase").mapInArrow(run, "slot long")
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, some in maps.toLocalIterator():
        at = (bucket - 1) * BITMAP // 8
        out[at:at + BITMAP // 8] = np.frombuffer(some, np.uint8)[:len(out) - at]
    return PhraseFilter(out)


def frequent_phrases(docs: DataFrame, min_count: int = 10, longest: int = 3, sample: float = 0.1,
                     filter_bits: int = 27, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All phrases of up to `longest` words that occur at least `min_count` times in a language.

    Toivonen's method: a sample proposes phrases, and one pass over all texts counts these and
    their negative border, which is every phrase that isn't proposed but whose parts are. A phrase
    of the border that turns out frequent may be part of longer ones, so a further pass counts
    those, until no pass finds any. So the sample decides how much is counted, never the result.

    Texts are split into pieces at `.,;:!?` and line breaks, and pieces into words at spaces and
    tabs; phrases stay within a piece. A-Z are lower-cased. Null texts have no words, and a null
    language counts as `und`. Returns `lang, size, phrase, n`, with one row of size 0 per language
    for the number of all its words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    proposed = count_phrases(texts.sample(sample, seed=1), longest - 1).where(
        (F.col("size") > 0) & (F.col("n") >= max(2, min_count * sample)))
    among, counted, found = phrase_filter(proposed, filter_bits), None, None
    while True:
        new = materialize(count_phrases(texts, longest, among, counted).where((F.col("n") >= min_count) | (F.col("size") == 0)),
                          scratch_path(spark, "phrases"))
        found = new if found is None else found.unionByName(new)
        parts = phrase_filter(new.where(F.col("size").between(1, longest - 1)), filter_bits)
        if not (parts.bits & ~among.bits).any():
            return found
        among, counted = PhraseFilter(among.bits | parts.bits), among


def collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, top: int = 2000,
                 absorbed: int = 50, **options) -> DataFrame:
    """The `top` phrases of 2 to `longest` words of each language whose words belong together most.

    A phrase that occurs `a` times is cut in two parts that occur `l` and `r` times; its score is
    floor(1,000,000 a² / (l r)) for the cut that gives the lowest, the first of equal ones. Phrases
    that lie within a longer frequent one at least `absorbed` % of the time are left out.
    `options` go to `frequent_phrases`, which also says what null and odd texts give.

    Returns `lang, rank, phrase, a, l, r, n, score`, with `n` the number of words of the language.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    found = frequent_phrases(docs, min_count, longest, **options)
    totals = found.where("size = 0").select("lang", F.col("n").alias("total"))
    known = found.where("size > 0").select("lang", "phrase", "n")
    phrases = found.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))

    head = lambda phrase, k: F.call_function("substring_index", phrase, F.lit(" "), k)
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", head(F.col("phrase"), F.col("k")))
            .withColumn("right", head(F.col("phrase"), F.col("k") - F.col("size"))))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = (phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"))
             .agg(F.max("a").alias("within")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * F.col("within") < absorbed * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def collocation_report(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{base}/documents.parquet"))
