"""Near-duplicate vectors by the order of their nearest reference points."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path
from .components import connected_components
from .runs import pairs_in_runs, spanning_links, whole_runs

SAMPLE = 4096
FOUND = "node long, other long, n_links long"


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of the sample that lie far apart: each is the farthest from those before."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


class PivotIndex:
    """Posts each vector under every combination of `shared` of its `nearest` closest pivots.

    Two vectors meet in a list exactly if they have at least `shared` of those pivots in common.
    """

    def __init__(self, pivots: np.ndarray, nearest: int, shared: int):
        self.pivots, self.nearest = pivots, min(nearest, len(pivots))
        self.shared = min(shared, self.nearest)
        self.combinations = np.array(list(combinations(range(self.nearest), self.shared)))

    def post(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's lists, and its closest pivots as two 64-bit sets."""
        order = np.argpartition(-(vectors @ self.pivots.T), self.nearest - 1, axis=1)[:, :self.nearest]
        order.sort(axis=1)
        lists = np.zeros((len(vectors), len(self.combinations)), np.int64)
        for column in self.combinations.T:
            lists = lists << 7 | order[:, column]
        sets = np.zeros((len(vectors), 2), np.uint64)
        for p in order.T:
            sets[np.arange(len(p)), p // 64] |= np.uint64(1) << (p % 64).astype(np.uint64)
        return lists, sets

    def first_shared_list(self, lists: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether a list is the first that two vectors share, so each pair is verified once."""
        last = (lists & 127).astype(np.uint64)
        full = np.uint64(2**64 - 1)
        low = np.where(last >= 63, full, (np.uint64(2) << np.minimum(last, 62)) - np.uint64(1))
        high = np.where(last < 64, np.uint64(0), full >> (np.uint64(127) - np.maximum(last, 64)))
        both = a & b
        return np.bitwise_count(both[:, 0] & low) + np.bitwise_count(both[:, 1] & high) == self.shared


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = 0.95, pivots: int = 128, nearest: int = 6, shared: int = 3,
                 list_rows: int = 4096) -> DataFrame:
    """Link vectors whose cosine is at least `min_cosine`.

    Reference points (at most 128) are picked from a sample of at most SAMPLE vectors; every
    vector is indexed by the set of its `nearest` closest ones. Vectors that share `shared` of
    them meet in an inverted list and are compared in double precision. Equal vectors are
    collapsed first. A list longer than `list_rows` is cut into blocks, and each pair of blocks
    is a group of its own, so a group of near copies of any size spreads over many tasks. The
    index finds about 98 % of the pairs at a cosine of 0.95 and more of the closer ones.

    Vectors that are null, zero, hold null or non-finite components, or differ in length from
    most of the sample have no links. Rows that repeat an id count as vectors of their own;
    rows with a null id are left out. Other columns are ignored.

    Returns `vec_id, n_links, component_id, kept`, one row per vector: the number of other
    vectors linked directly, and the smallest id reachable by links.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("v")).where("vec_id is not null")
    sound = F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("v", F.when(F.coalesce(sound, F.lit(False)), F.col("v")))
    distinct = materialize(rows.where("v is not null").groupBy("v")
                           .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                           scratch_path(spark, "vectors"))
    sample = [r.v for r in distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("v").collect()]
    lengths = [len(v) for v in sample]
    width = max(set(lengths), key=lambda n: (lengths.count(n), n)) if lengths else 0
    links = spark.createDataFrame([], FOUND)
    if width:
        index = PivotIndex(choose_pivots(np.array([v for v in sample if len(v) == width]), min(pivots, 128)),
                           nearest, shared)
        links = materialize(_compare(distinct.where(F.size("v") == width), index, min_cosine, list_rows),
                            scratch_path(spark, "vector-links"))
    groups = connected_components(links.where("other is not null").select(
        F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.where("other is null").groupBy("node").agg(F.sum("n_links").alias("linked"))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "v", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _compare(distinct: DataFrame, index: PivotIndex, min_cosine: float, list_rows: int) -> DataFrame:
    """Links of distinct vectors: per node its number of linked vectors (`other` is null), and
    links enough to connect what is connected."""
    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                v = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                v = v / np.linalg.norm(v, axis=1, keepdims=True)
                lists, sets = index.post(v)
                row = np.repeat(np.arange(part.num_rows), lists.shape[1])
                data = pa.array([x.tobytes() for x in v], pa.binary())
                yield pa.record_batch({
                    "list": lists.ravel(), "node": part.column("node").take(pa.array(row)),
                    "copies": part.column("copies").take(pa.array(row)),
                    "low": sets[row, 0].view(np.int64), "high": sets[row, 1].view(np.int64),
                    "v": data.take(pa.array(row))})

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "cell"):
            cell, lists, block, node, copies, low, high = (
                table.column(x).to_numpy() for x in ("cell", "list", "block", "node", "copies", "low", "high"))
            crossing = table.column("crossing").to_numpy()
            v = np.frombuffer(b"".join(table.column("v").to_pylist())).reshape(len(node), -1)
            sets = np.stack([low, high], axis=1).view(np.uint64)
            linked, a, b, held = np.zeros(len(node), np.int64), [], [], 0
            for i, j in pairs_in_runs(cell):
                once = (lists[i] == lists[j]) & (~crossing[i] | (block[i] != block[j]))
                once &= index.first_shared_list(lists[i], sets[i], sets[j])
                i, j = i[once], j[once]
                near = np.concatenate([np.einsum("ij,ij->i", v[i[k:k + 8192]], v[j[k:k + 8192]]) >= min_cosine
                                       for k in range(0, len(i), 8192)] or [np.zeros(0, bool)])
                i, j = i[near], j[near]
                linked[i] += copies[j]  # i and j hold no row twice
                linked[j] += copies[i]
                a.append(node[i])
                b.append(node[j])
                held += len(i)
                if held > 1 << 20:
                    x, y = spanning_links(np.concatenate(a), np.concatenate(b))
                    a, b, held = [x], [y], 0
            some = linked > 0
            if some.any():
                x, y = spanning_links(np.concatenate(a), np.concatenate(b))
                n = int(some.sum())
                yield pa.record_batch({
                    "node": np.concatenate([node[some], x]),
                    "other": pa.array([None] * n + y.tolist(), pa.int64()),
                    "n_links": np.concatenate([linked[some], np.zeros(len(x), np.int64)])})

    posted = distinct.select("node", "copies", "v").mapInArrow(
        post, "list long, node long, copies long, low long, high long, v binary")
    blocks = (posted.groupBy("list").count().where(F.col("count") > list_rows)
              .select("list", F.ceil(F.col("count") / list_rows).alias("blocks")))
    n = F.coalesce("blocks", F.lit(1))
    cells = (posted.join(blocks, "list", "left").withColumn("block", F.pmod(F.xxhash64("node"), n))
             .withColumn("with", F.explode(F.sequence(F.lit(0), n - 1)))
             .withColumn("cell", F.xxhash64("list", F.least("block", "with"), F.greatest("block", "with")))
             .withColumn("crossing", F.col("block") != F.col("with")).drop("blocks", "with"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(verify, FOUND)


def near_vector_report(spark: SparkSession, base: str) -> DataFrame:
    """For each embedding, how many others are nearly equal and the smallest id of its group."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
