"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import shared_encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class BestFit:
    """Online best-fit with a bounded number of open bins.

    `free` has bit f set when a bin with f free places is open, so the tightest bin that
    takes an item is the lowest set bit from the item's length up. When too many bins are
    open, the fullest closes first.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free, self.opened, self.count = 0, 0, 0
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free &= ~(1 << space)
        self.opened -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin for an item of that length, and the offset in it."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.count
            self.count += 1
        left = space - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.opened += 1
            if self.opened > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - space


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids and `end_id`, cut into pieces of at most `capacity`.

    Only longer documents are cut: into full pieces, and a first one that takes the rest.
    `ids` holds little-endian unsigned 32-bit numbers. Null texts count as empty, so each row
    gives at least one piece. Other columns of `docs` are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                data, n = ids.tobytes() + end_id.to_bytes(4, "little"), len(ids) + 1
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, data[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(data)
                if held > 4 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, PIECES))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                           names=["doc_id", "piece", "start", "length", "ids"])


def pack(items: DataFrame, capacity: int = 1024, most_open: int = 4096, length_col: str = "length",
         order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add `sequence_id` and `offset` to items, so that few sequences of `capacity` hold all.

    Items are dealt out by a hash of their `order` columns and arrive in that hash's order in
    each task, so a restarted task gives the same result. They are placed online (`BestFit`),
    the longest of each arriving batch first, which fills better. A task leaves at most
    `most_open` sequences part full. Items longer than `capacity` raise an error; an item of
    length 0 takes no place. All columns of `items` are kept, but `sequence_id` and `offset`
    are replaced; an empty table gives an empty one.
    """
    items = items.drop("sequence_id", "offset", "_order")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(length_col).to_pylist()
            if lengths and max(lengths) > capacity:
                raise ValueError(f"an item of {max(lengths)} doesn't fit into {capacity}")
            placed = np.zeros((len(lengths), 2), np.int64)
            for i in np.argsort(-np.array(lengths, np.int64), kind="stable").tolist():
                placed[i] = bins.place(lengths[i])
            columns = [*batch.columns[:-1], pa.array(base + placed[:, 0]), pa.array(placed[:, 1])]
            yield pa.record_batch(columns, names=out.names)

    out = items.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    dealt = items.withColumn("_order", F.xxhash64(*order))
    return (dealt.repartition("_order").sortWithinPartitions("_order", *order)
            .mapInArrow(run, out))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and pack them: `doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`. Only lengths and checksums are shuffled, unless `keep_ids` asks for
    the pieces' token ids too, as `ids` (little-endian unsigned 32-bit numbers)."""
    pieces = tokenized_pieces(docs, tokenizer, end_id, capacity)
    ids = ["ids"] if keep_ids else []
    items = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *ids)
    # The checksum tells documents apart that share an id, so that a restarted task sorts them alike.
    return pack(items, capacity, order=("doc_id", "piece", "ids_crc32"))


def packing_report(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"), path, end_id=2)
