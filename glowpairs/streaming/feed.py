"""Streaming ingest of the raw review feed: good records to a raw table, bad lines aside.

Each micro-batch is judged and parsed with the same expressions as the batch readers
(`sources.feeds`), then written to `batch_id=<n>` partitions of the two output tables.
A replayed batch after a restart rewrites its own partition with the same rows, so
output is exactly once without any coordination beyond the streaming checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import REVIEW_SCHEMA
from ..sources.feeds import is_blank, judge_lines, parse_lines


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace one micro-batch's partition of a table (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def split_feed_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok records with the review fields, bad lines with their unusable fields)."""
    reviews = lines.where((F.col("feed") == "reviews") & ~is_blank(F.col("line")))
    judged = judge_lines(reviews, REVIEW_SCHEMA)
    ok = parse_lines(judged.where("ok"), REVIEW_SCHEMA, keep=("line_id", "file_name", "line_no"))
    bad = judged.where(~F.col("ok")).select("line_id", "file_name", "line_no", "line",
                                            "bad_fields")
    return ok, bad


def ingest_review_feed(lines: DataFrame, raw_table: str, quarantine: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of feed lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok, bad = split_feed_batch(batch)
            write_batch_partition(ok, raw_table, batch_id)
            write_batch_partition(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_partitioned(spark, table: str) -> DataFrame:
    """A table written by micro-batch partitions, without the batch column."""
    return spark.read.parquet(table).drop("batch_id")
