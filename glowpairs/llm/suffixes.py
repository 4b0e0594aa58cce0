"""Passages that documents share, found in a sparse suffix array over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path
from .runs import whole_runs

#: An odd multiplier and its inverse modulo 2**64, for hashes of word sequences.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2**64)
SUFFIX = "prefix long, whole long, doc_id long, first int, lead int, windows binary"
FOUND = "doc_id long, first int, last int, content long, settled boolean"


class SequenceHashes:
    """64-bit hashes of any run of words of a text, from sums over its words."""

    def __init__(self, text: str):
        words = text.encode("utf-8", "replace").split()
        digest = xxhash.xxh3_64_intdigest
        values = np.fromiter((digest(w) for w in words), np.uint64, len(words))
        self.n = len(words)
        power = np.full(self.n + 1, STEP, np.uint64)
        back = np.full(self.n + 1, BACK, np.uint64)
        power[0] = back[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(power)[:-1])])
        self.back = np.cumprod(back)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[begin]) * self.back[begin]
        return (mixed ^ mixed >> np.uint64(31)) * np.uint64(STEP)


def sparse_suffixes(text: str, min_words: int, window: int) -> Iterator[np.ndarray] | None:
    """Suffixes of a text that start at minimiser positions, with the passages they stand for.

    A passage is any run of `min_words` words. It is represented by the one of its first
    `window` positions whose next `min_words - window + 1` words have the smallest hash. Equal
    passages thus choose the same place, whatever surrounds them. Neighbouring passages mostly
    share it. Returns the hash of the suffix's first words; that of all words in its passages;
    the first passage's start; how far the suffix starts behind that; and every passage's hash.
    """
    hashes = SequenceHashes(text)
    starts = np.arange(hashes.n - min_words + 1)
    if not len(starts):
        return None
    places = np.arange(hashes.n - min_words + window)
    prefix = hashes.of(places, places + min_words - window + 1)
    chosen = starts + np.lib.stride_tricks.sliding_window_view(prefix, window).argmin(axis=1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    lead = chosen[first] - first
    whole = hashes.of(first, last + min_words) ^ (lead + 64 * (last - first)).astype(np.uint64)
    passages = (hashes.of(starts, starts + min_words) >> np.uint64(32)).astype("<u4")
    return prefix[chosen[first]], whole, first, lead, np.split(passages, first[1:])


def _settle(table: pa.Table, min_words: int, at_edge: tuple[bool, bool]) -> pa.RecordBatch | None:
    """Compare neighbours in a stretch of the suffix array that holds whole runs of a prefix.

    Where neighbours of different documents agree in all words of their passages, these are
    settled as shared. Other suffixes that share a prefix, and those at a partition's edge,
    whose neighbours lie elsewhere, give out their passages one by one, to be matched by
    content; so does one suffix from either end of each settled group, for the others to match.
    """
    prefix, whole, doc, first, lead = (table.column(i).to_numpy() for i in range(5))
    new_prefix = np.diff(prefix, prepend=~prefix[0]) != 0
    new_group = new_prefix | (np.diff(whole, prepend=~whole[0]) != 0)
    run, group = np.cumsum(new_prefix) - 1, np.cumsum(new_group) - 1
    begin = np.flatnonzero(new_group)
    end = np.append(begin[1:], len(doc)) - 1
    settled = (doc[begin] != doc[end])[group]
    open_run = np.bincount(run[begin]) > 1
    open_run[0] |= at_edge[0]
    open_run[-1] |= at_edge[1]
    tip = np.zeros(len(doc), bool)
    tip[begin] = tip[end] = True
    given = np.flatnonzero(open_run[run] & (~settled | tip))
    windows = [np.frombuffer(x, "<u4") for x in table.column(5).take(pa.array(given)).to_pylist()]
    n = np.fromiter(map(len, windows), np.int64, len(windows))
    row = np.repeat(given, n)
    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    values = np.concatenate([*windows, np.zeros(0, "<u4")]).astype(np.uint64)
    place = (lead[row] - within).astype(np.int64).view(np.uint64)
    content = ((prefix[row].view(np.uint64) ^ values << np.uint64(7)) + place) * np.uint64(STEP)
    done = np.flatnonzero(settled)
    length = np.array([len(x) // 4 for x in table.column(5).take(pa.array(done)).to_pylist()], np.int64)
    if not len(done) + len(row):
        return None
    return pa.record_batch({
        "doc_id": np.concatenate([doc[done], doc[row]]),
        "first": np.concatenate([first[done], first[row] + within]).astype(np.int32),
        "last": np.concatenate([first[done] + length + min_words - 1, first[row] + within + min_words]).astype(np.int32),
        "content": pa.array(np.concatenate([np.zeros(len(done), np.int64), content.view(np.int64)]),
                            mask=np.arange(len(done) + len(row)) < len(done)),
        "settled": np.concatenate([np.ones(len(done), bool), settled[row]])})


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = 50, window: int = 16) -> DataFrame:
    """All passages of at least `min_words` words that another document holds as well.

    Suffixes at minimiser positions are sorted by their content over the whole cluster (a range
    partitioning that also splits equal ones, so a passage in a third of all documents is no
    hot group) and compared with their neighbours. Matches are then extended to the left and
    right, word by word, as far as `min_words` words in a row agree. The result is exact but
    for hash collisions: a word is covered if and only if a run of `min_words` words around it
    occurs in a document with another id.

    Words are separated by ASCII white space and compared as they are. Null, empty and shorter
    texts have no passages. Rows that repeat an id count as one document; rows with a null id
    are left out. Other columns are ignored.

    Returns `doc_id, first_word, end_word, n_words`, one row per longest covered stretch.
    """
    spark = docs.sparkSession

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ids, held = [], [], 0
            for k, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                if found := sparse_suffixes(text.as_py() or "", min_words, window):
                    parts.append(found)
                    ids.append(np.full(len(found[0]), doc_id))
                    held += len(found[0])
                if parts and (held > 50_000 or k + 1 == batch.num_rows):
                    prefix, whole, first, lead = (np.concatenate([p[i] for p in parts]) for i in range(4))
                    yield pa.record_batch({
                        "prefix": prefix.view(np.int64), "whole": whole.view(np.int64), "doc_id": np.concatenate(ids),
                        "first": first.astype(np.int32), "lead": lead.astype(np.int32),
                        "windows": pa.array([x.tobytes() for p in parts for x in p[4]], pa.binary())})
                    parts, ids, held = [], [], 0

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for table in whole_runs(batches, "prefix"):
            if held is not None:
                if found := _settle(held, min_words, (first, False)):
                    yield found
                first = False
            held = table
        if held is not None and (found := _settle(held, min_words, (first, True))):
            yield found

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    array = (texts.where("doc_id is not null and text is not null").mapInArrow(suffixes, SUFFIX)
             .repartitionByRange("prefix", "whole", "doc_id", "first")
             .sortWithinPartitions("prefix", "whole", "doc_id", "first"))
    found = materialize(array.mapInArrow(neighbours, FOUND), scratch_path(spark, "suffix-matches"))
    loose = found.where("content is not null")
    shared = (loose.groupBy("content").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("content"))
    spans = found.where("content is null").select("doc_id", "first", "last").union(
        loose.where("not settled").join(shared, "content", "left_semi").select("doc_id", "first", "last"))
    by_place = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached, 0).otherwise(1)
    return (spans.withColumn("starts", starts).withColumn("stretch", F.sum("starts").over(by_place))
            .groupBy("doc_id", "stretch").agg(F.min("first").alias("first_word"), F.max("last").alias("end_word"))
            .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words")))


def shared_passage_report(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 and more words that occur in several documents."""
    return shared_passages(spark.read.parquet(f"{base}/documents.parquet"))
