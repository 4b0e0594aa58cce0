"""SimHash fingerprints, linked through the anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path
from .components import connected_components
from .runs import pairs_in_runs, spanning_links, whole_runs

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLOCK = 1 << 18


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over shingles of `words` words; 0 for a text without words."""
    parts = (text or "").encode().translate(LOWER).split()  # splits at space and 9 to 13
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(parts) - words + 1, 1)
    first, last = starts[:n].tolist(), ends[min(words, len(parts)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        hashes = np.fromiter((digest(joined[i:j], seed) for i, j in
                              zip(first[at:at + BLOCK], last[at:at + BLOCK])), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 3) -> DataFrame:
    """`doc_id, fingerprint` (the 64 bits as a signed long) of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": prints.view(np.int64)})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


@cache
def _flips(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit flips of at most `reach` bits that lead to a code word, by syndrome.

    The Hamming code of length 31 has the numbers 1 to 31 as the columns of its check matrix:
    the syndrome is their exclusive or over the set bits, and zero for a code word.
    """
    by: list[list[int]] = [[] for _ in range(32)]
    for k in range(reach + 1):
        for columns in combinations(range(1, 32), k):
            syndrome = mask = 0
            for c in columns:
                syndrome, mask = syndrome ^ c, mask | 1 << (c - 1)
            by[syndrome].append(mask)
    counts = np.array([len(x) for x in by])
    return np.array([m for x in by for m in x], np.int64), np.cumsum(counts) - counts, counts


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor in reach of each fingerprint: the fingerprints' rows, and the anchors.

    Two fingerprints that differ in at most `max_bits` bits differ in at most half of that in
    one of their halves. There, the code word nearest to the one (at most one bit away, the
    code's covering radius) is at most 1 + max_bits // 2 bits from the other.
    """
    flips, first, counts = _flips(1 + max_bits // 2)
    rows, found = [], []
    for half in (0, 1):
        value = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0x7FFFFFFF
        syndrome = np.zeros(len(value), np.int64)
        for bit in range(5):
            members = sum(1 << (c - 1) for c in range(1, 32) if c >> bit & 1)
            syndrome |= (np.bitwise_count(value & members).astype(np.int64) & 1) << bit
        n = counts[syndrome]
        row = np.repeat(np.arange(len(value)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        rows.append(row)
        found.append(value[row] ^ flips[first[syndrome[row]] + within] | half << 31)
    return np.concatenate(rows), np.concatenate(found)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints of `prints(node, fingerprint)` that differ in at
    most `max_bits` bits, reduced per anchor group to links that connect the same nodes."""
    def replicate(batches):
        for batch in batches:
            node, value = (batch.column(i).to_numpy() for i in (0, 1))
            for at in range(0, len(node), 4096):
                row, anchor = anchors(value[at:at + 4096], max_bits)
                yield pa.record_batch({"anchor": anchor, "node": node[at:at + 4096][row],
                                       "fingerprint": value[at:at + 4096][row]})

    def compare(batches):
        for table in whole_runs(batches, "anchor"):
            anchor, node, value = (table.column(i).to_numpy() for i in range(3))
            a, b, held = [], [], 0
            for i, j in pairs_in_runs(anchor):
                near = np.bitwise_count((value[i] ^ value[j]).view(np.uint64)) <= max_bits
                a.append(node[i[near]])
                b.append(node[j[near]])
                held += len(a[-1])
                if held > 1 << 20:
                    x, y = spanning_links(np.concatenate(a), np.concatenate(b))
                    a, b, held = [x], [y], 0
            if a and sum(map(len, a)):
                x, y = spanning_links(np.concatenate(a), np.concatenate(b))
                yield pa.record_batch({"a": x, "b": y})

    return (prints.select("node", "fingerprint")
            .mapInArrow(replicate, "anchor long, node long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most `max_bits` bits.

    Equal fingerprints are collapsed first, so a fingerprint that a third of all documents
    share is compared once. Each distinct one is sent to every anchor of the covering code in
    reach (`anchors`), which finds all links without comparing all pairs.

    Null and blank texts have the fingerprint 0 and are linked like any other. Rows that repeat
    an id and text give the same row again; rows with a null id are left out. Other columns of
    `docs` are ignored.

    Returns `doc_id, fingerprint, component_id`: the component is the smallest id reachable.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, id_col, text_col, words).where("doc_id is not null"),
                         scratch_path(spark, "fingerprints"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                           scratch_path(spark, "distinct-fingerprints"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its fingerprint in hex and the smallest document id of its group."""
    found = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
