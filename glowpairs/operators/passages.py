"""Find the review passages that match shopper questions best."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.layout import with_columns_once
from ..plans.storage import materialize, scratch_path

CELLS = 4_000_000


def terms(text: Column) -> Column:
    """Maximal runs of letters and decimal digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def cut_passages(reviews: DataFrame, words: int = 40) -> DataFrame:
    """`product_id, passage, terms, passage_id`: clean texts in pieces of `words` words, equal pieces
    of one product once."""
    # A column of its own, or a long text would be split again for each of its pieces.
    split = with_columns_once(reviews.select("product_id", "clean_text"), {"every": F.split("clean_text", " ")})
    pieces = F.transform(F.sequence(F.lit(1), F.size("every"), F.lit(words)), lambda i: F.array_join(F.slice("every", i, words), " "))
    return (split.select("product_id", F.explode(pieces).alias("passage")).distinct()
            .withColumns({"terms": terms(F.col("passage")), "passage_id": F.monotonically_increasing_id()}))


def _occurrences(lists: pa.ListArray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where and how often some words occur in lists of terms: word and list numbers, ordered by word,
    with their counts; and the length of each list."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    found = pc.fill_null(pc.index_in(lists.flatten(), value_set=words), -1).to_numpy()
    place = np.repeat(np.arange(len(sizes)), sizes)[found >= 0]
    cells, often = np.unique(found[found >= 0].astype(np.int64) * len(sizes) + place, return_counts=True)
    return *np.divmod(cells, max(len(sizes), 1)), often, sizes


def _holders(passages: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many passages hold each word. Every task sends one count per word, and no other term."""
    shared = passages.sparkSession.sparkContext.broadcast(pa.array(vocabulary, pa.string()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        held = np.zeros(len(words), np.int64)
        for batch in batches:
            held += np.bincount(_occurrences(batch.column(0), words)[0], minlength=len(words))
        some = np.flatnonzero(held)
        yield pa.record_batch([words.take(pa.array(some)), pa.array(held[some])], names=["term", "d"])

    counts = passages.select("terms").mapInArrow(run, "term string, d long")
    return dict(counts.groupBy("term").agg(F.sum("d")).collect())


def _best(passages: DataFrame, asked: list, rarity: dict[str, float], mean_terms: float, k: int) -> DataFrame:
    """The k best passages for each of some questions, within every batch of passages."""
    vocabulary = sorted(rarity)
    number = {t: i for i, t in enumerate(vocabulary)}
    askers: list[list[int]] = [[] for _ in vocabulary]
    for i, question in enumerate(asked):
        for t in question.terms:
            if t in number:
                askers[number[t]].append(i)
    shared = passages.sparkSession.sparkContext.broadcast((
        pa.array(vocabulary, pa.string()), [np.array(a) for a in askers], np.array([rarity[t] for t in vocabulary]),
        np.array([q.set_id for q in asked])))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, wanted, rare, ids = shared.value
        step = max(CELLS // len(ids), 1)
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            term, place, often, sizes = _occurrences(batch.column(1), words)
            weight = rare[term] * 2.2 * often / (often + 0.3 + 0.9 * sizes[place] / mean_terms)
            scores = np.zeros((len(ids), len(sizes)))
            edges = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                scores[np.ix_(wanted[term[a]], place[a:b])] += weight[a:b]
            top = np.argpartition(-scores, min(k, len(sizes)) - 1, axis=1)[:, :k]
            value = np.take_along_axis(scores, top, axis=1)
            q, j = np.nonzero(value > 0)
            yield pa.record_batch([pa.array(ids[q]), batch.column(0).take(pa.array(top[q, j])), pa.array(value[q, j])],
                                  names=["set_id", "passage_id", "score"])

    return passages.select("passage_id", "terms").mapInArrow(run, "set_id long, passage_id long, score double")


def find_passages(questions: DataFrame, reviews: DataFrame, k: int = 5, words: int = 40, block: int = 20_000) -> DataFrame:
    """The k passages of reviews (`product_id, clean_text`) that match each question best.

    Passages are ranked by BM25 (k1 1.2, b 0.75) over the question's distinct terms. Questions with
    the same terms are answered once, and in blocks of `block`: a block's terms are sent to all
    tasks, each task scores its own passages against them, and only its k best per question are
    shuffled. So frequent words cost time in every task but never a large group.

    Null questions, and those that share no term with any passage, have no row. Returns
    `question_id, rank, product_id, passage, score`.
    """
    spark = questions.sparkSession
    passages = materialize(cut_passages(reviews, words), scratch_path(spark, "passages"))
    n, mean_terms = passages.agg(F.count("*"), F.avg(F.size("terms"))).first()
    asked = questions.select("question_id", F.array_sort(F.array_distinct(terms(F.col("question")))).alias("terms")).where("size(terms) > 0")
    sets = materialize(asked.select("terms").distinct().withColumn("set_id", F.monotonically_increasing_id()), scratch_path(spark, "questions"))
    blocks = -(-sets.count() // block)
    if not n or not blocks:
        return spark.createDataFrame([], "question_id long, rank int, product_id string, passage string, score double")
    found = None
    for i in range(blocks):
        part = sets.where(F.pmod(F.xxhash64("set_id"), F.lit(blocks)) == i)
        some = part.collect()
        known = _holders(passages, sorted({t for q in some for t in q.terms})) if some else {}
        if known:
            rarity = {term: math.log(1 + (n - d + 0.5) / (d + 0.5)) for term, d in known.items()}
            best = _best(passages, some, rarity, mean_terms, k)
            found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "question_id long, rank int, product_id string, passage string, score double")
    order = Window.partitionBy("set_id").orderBy(F.desc("score"), "passage_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (ranked.join(passages.select("passage_id", "product_id", "passage"), "passage_id")
            .join(sets, "set_id").join(asked, "terms")
            .select("question_id", F.col("rank").cast("int").alias("rank"), "product_id", "passage", "score"))
