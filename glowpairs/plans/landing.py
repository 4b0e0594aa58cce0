"""Landing of raw feed lines: good records to raw tables, bad lines to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import feeds
from . import storage

RAW_TABLES = {"reviews": "raw_reviews", "meta": "raw_catalog"}
QUARANTINE_COLUMNS = ("feed", "file_name", "line_no", "line_id", "line", "bad_fields")


def validate_feeds(feed_lines: DataFrame, out: str) -> DataFrame:
    """Judge every line, and write those that are not ok to `out`/quarantine."""
    judged = storage.materialize(feeds.judge_feeds(feed_lines), f"{out}/judged")
    judged.where(~F.col("ok")).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{out}/quarantine")
    return judged.select(*feeds.VERDICT_COLUMNS)


def load_raw_feeds(feed_lines: DataFrame, out: str) -> DataFrame:
    """Fill raw_reviews, raw_catalog and quarantine under `out`, and tell what became of each line.

    A file delivered again under the name `<file>_retry.jsonl` counts as the same file, so each
    of its lines enters a raw table once: the good delivery with the greatest line_id. A
    byte-order mark before a record is ignored. `feed_lines` holds all deliveries so far; the
    tables are replaced, so loading the same lines again changes nothing.
    """
    judged = storage.materialize(
        feeds.judge_feeds(feed_lines.withColumn("record", F.regexp_replace("line", r"^\x{FEFF}", "")), "record"),
        f"{out}/judged")
    blank = feeds.is_blank(F.col("record"))
    good = F.when(F.col("ok"), F.struct("line_id", "record"))
    source = F.regexp_replace("file_name", r"_retry\.jsonl\z", ".jsonl").alias("source_file")
    lines = storage.materialize(
        judged.groupBy("feed", source, "line_no").agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if("ok").alias("good_lines"),
            F.min(blank).alias("blank"), F.max(good).alias("good")),
        f"{out}/lines")
    for feed, name in RAW_TABLES.items():
        loaded = lines.where((F.col("feed") == feed) & F.col("good").isNotNull()).select(
            "source_file", "line_no", "good.*")
        (feeds.parse_lines(loaded, feeds.FEED_SCHEMAS[feed], "record", ("line_id", "source_file", "line_no"))
         .write.mode("overwrite").parquet(f"{out}/{name}"))
    judged.where(~F.col("ok") & ~blank).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    status = F.when(F.col("good").isNotNull(), "loaded").when(F.col("blank"), "blank").otherwise("quarantined")
    return lines.select("feed", "source_file", "line_no", "deliveries", "good_lines",
                        F.col("good.line_id").alias("line_id"), status.alias("status"))
