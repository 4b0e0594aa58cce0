"""Streaming review cleaning with first-arrival dedup, and live product profiles.

Records arrive in `arrived_at` order. The stream cleans them like the batch build. Of each review
key (the 128-bit digest of product_id and clean text) it accepts the earliest record of the first
micro-batch that has the key, and nothing later. The state store remembers 16 bytes per key and no
review, so its size doesn't depend on how long the texts are. Keys are dealt into a fixed number of
groups, and a micro-batch reads and writes the keys of the groups that it touches.

Before keys are shuffled, each task keeps only the earliest record of every key it has read, so a
text that fills a third of a batch is a few rows. A replayed batch after a restart starts from the
same state and rewrites its own partition, `batch_id=<n>`, with the same rows. The state lies under
the query's checkpoint and has as many partitions as `spark.sql.shuffle.partitions` when the query
first starts; a large stream wants the RocksDB state store provider.

The profile table is kept as changes: each micro-batch writes the counts of its newly
accepted records for the products that have any, and readers add them up. Now and then the
totals so far are written too, so that readers need only the changes since.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import DEFAULT, BuildConfig
from ..operators import reviews as rev
from ..plans import storage

ACCEPTED_COLUMNS = ("product_id", "clean_text", "word_count", "rating", "helpful_vote",
                    "verified_purchase", "user_id", "timestamp", "arrived_at")
ARRIVAL_ORDER = ("arrived_at", "helpful_vote", "rating", "verified_purchase", "user_id", "timestamp")

KEY_BYTES = 16
KEY_GROUPS = 512


def review_key(product_id, clean_text):
    return F.unhex(F.md5(F.concat_ws("\u0001", product_id, clean_text)))


def _earliest(reviews: pd.DataFrame) -> pd.DataFrame:
    """One record per key: the earliest, then the one the build would keep. Only records that share
    a key are sorted."""
    repeated = reviews["key"].duplicated(keep=False)
    if not repeated.any():
        return reviews
    first = reviews[repeated].sort_values(list(ARRIVAL_ORDER), ascending=[True] + [False] * 5, kind="stable").drop_duplicates("key")
    return pd.concat([reviews[~repeated], first])


def _earliest_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest record of each key of a batch. Texts stay in Arrow, and most batches repeat no key."""
    for reviews in batches:
        if pc.count_distinct(reviews["key"], mode="all").as_py() < len(reviews):
            order = reviews.select(["key", *ARRIVAL_ORDER]).to_pandas()
            reviews = reviews.take(pa.array(_earliest(order).index.to_numpy()))
        yield reviews


def _accept_new(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest records of those keys of a group that were never seen before."""
    seen = bytes(state.get[0]) if state.exists else b""
    known = {seen[i:i + KEY_BYTES] for i in range(0, len(seen), KEY_BYTES)}
    new = None
    for reviews in batches:
        some = reviews[[bytes(k) not in known for k in reviews["key"]]]
        new = some if new is None else pd.concat([new, some])
        if len(new):
            new = _earliest(new)
    if new is not None and len(new):
        state.update((seen + b"".join(new["key"]),))
        yield new[list(ACCEPTED_COLUMNS)]


def first_arrivals(reviews: DataFrame, cfg: BuildConfig = DEFAULT, key_groups: int = KEY_GROUPS) -> DataFrame:
    """The usable records of a stream whose key has not occurred before, with the review defaults.

    `key_groups` has to stay the same for the lifetime of a checkpoint. A group should hold at most
    some thousand keys in the end, so a stream of billions of reviews wants a million groups.
    """
    usable = rev.fill_review_defaults(
        rev.usable_reviews(reviews, cfg.min_review_words, extra=("arrived_at",)), cfg.default_rating)
    keyed = usable.select(review_key(F.col("product_id"), F.col("clean_text")).alias("key"), *ACCEPTED_COLUMNS)
    return (keyed.mapInArrow(_earliest_per_batch, keyed.schema)
            .withColumn("key_group", F.pmod(F.xxhash64("key"), F.lit(key_groups))).groupBy("key_group")
            .applyInPandasWithState(_accept_new, usable.select(*ACCEPTED_COLUMNS).schema, "keys binary", "append",
                                    GroupStateTimeout.NoTimeout))


def _profile_delta(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("verified_purchase")).alias("verified_count"),
        F.count_if(F.col("rating") >= 4.0).alias("pos_count"),
        F.count_if(F.col("rating") <= 2.0).alias("neg_count"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.max("arrived_at").alias("last_arrival"))


SNAPSHOT_COLUMNS = ("product_id", "review_count", "verified_count", "pos_count", "neg_count",
                    "rating_sum", "last_arrival")
COMPACT_EVERY = 50


def _written_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batches whose partition of a table is complete, in order."""
    ids = [int(n.split("=", 1)[1]) for n in storage.list_files(spark, folder) if n.startswith("batch_id=")]
    return sorted(i for i in ids if storage.exists(spark, f"{folder}/batch_id={i}/_SUCCESS"))


def _totals(spark: SparkSession, profile_table: str, batch_id: int | None = None) -> DataFrame | None:
    """Per-product sums up to a batch: the last totals written before it and all later changes."""
    earlier = [i for i in _written_batches(spark, f"{profile_table}/totals") if batch_id is None or i < batch_id]
    start = earlier[-1] if earlier else -1
    paths = [f"{profile_table}/totals/batch_id={start}"] if earlier else []
    paths += [f"{profile_table}/changes/batch_id={i}" for i in _written_batches(spark, f"{profile_table}/changes")
              if i > start and (batch_id is None or i <= batch_id)]
    if not paths:
        return None
    sums = [F.sum(c).alias(c) for c in SNAPSHOT_COLUMNS[1:-1]]
    return spark.read.parquet(*paths).groupBy("product_id").agg(*sums, F.max("last_arrival").alias("last_arrival"))


def upsert_profiles(spark: SparkSession, accepted: DataFrame, batch_id: int, profile_table: str,
                    compact_every: int = COMPACT_EVERY) -> None:
    """Write the changes of one micro-batch and, every `compact_every` batches, new totals."""
    _profile_delta(accepted).select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(
        f"{profile_table}/changes/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        _totals(spark, profile_table, batch_id).write.mode("overwrite").parquet(
            f"{profile_table}/totals/batch_id={batch_id}")


def stream_clean_reviews(reviews: DataFrame, clean_table: str, checkpoint: str,
                         profile_table: str | None = None, cfg: BuildConfig = DEFAULT,
                         available_now: bool = True, key_groups: int = KEY_GROUPS) -> StreamingQuery:
    """Start the stream; with `profile_table`, also upsert per-product statistics."""
    spark = reviews.sparkSession

    def handle(accepted: DataFrame, batch_id: int) -> None:
        written = storage.materialize(accepted, f"{clean_table}/batch_id={batch_id}")
        if profile_table:
            upsert_profiles(spark, written, batch_id, profile_table)

    writer = (first_arrivals(reviews, cfg, key_groups).writeStream.outputMode("append")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean_table(spark: SparkSession, clean_table: str) -> DataFrame:
    return spark.read.parquet(clean_table).select(*ACCEPTED_COLUMNS)


def read_profiles(spark: SparkSession, profile_table: str) -> DataFrame:
    """The current profile table: one row per product with an accepted review."""
    snap = _totals(spark, profile_table)
    if snap is None:
        return spark.createDataFrame([], "product_id string, review_count bigint, "
                                         "verified_count bigint, pos_count bigint, neg_count bigint, "
                                         "avg_rating double, last_arrival timestamp")
    return snap.select("product_id", "review_count", "verified_count", "pos_count", "neg_count",
                       (F.col("rating_sum") / F.col("review_count")).alias("avg_rating"),
                       "last_arrival")
