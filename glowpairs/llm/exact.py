"""Exact deduplication with the most frequent texts settled before the shuffle."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the built-in function's fast path."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = 0.001) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the largest id stays.

    A text that a large share of all documents have would send them all to one task. So a
    Misra-Gries summary (`freqItems`, at most 1/support digests) proposes frequent digests
    first, an exact count settles each one's winner, and those few winners are broadcast and
    joined on the map side. All other digests, each with less than `support` of the rows, are
    grouped by an ordinary shuffle.

    Null texts count as empty. Rows that repeat an id are counted in `group_size` and all
    carry the same verdict; a null id is never a winner unless all ids of its group are null.
    Other columns of `docs` are ignored. An empty table gives an empty result.

    Returns `doc_id, keep_id, group_size, kept, text_sha256`, one row per input row.
    """
    spark = docs.sparkSession
    digest = F.sha2(fold_ascii_case(F.coalesce(F.col(text_col), F.lit(""))).cast("binary"), 256)
    keyed = materialize(docs.select(F.col(id_col).alias("doc_id"), digest.alias("text_sha256")),
                        scratch_path(spark, "digests"))
    winner = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    frequent = (keyed.freqItems(["text_sha256"], support)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    hot = materialize(keyed.join(F.broadcast(frequent), "text_sha256", "left_semi")
                      .groupBy("text_sha256").agg(*winner), scratch_path(spark, "frequent"))
    rest = keyed.join(F.broadcast(hot), "text_sha256", "left_anti")
    settled = keyed.join(F.broadcast(hot), "text_sha256").unionByName(
        rest.join(rest.groupBy("text_sha256").agg(*winner), "text_sha256"))
    return settled.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "text_sha256")


def exact_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """For each document, which copy of its text stays and how many copies there are."""
    return exact_duplicates(spark.read.parquet(f"{base}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
with folded as (
  select doc_id, sha256(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) as text_sha256
  from documents)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
  doc_id = max(doc_id) over same as kept, text_sha256
from folded window same as (partition by text_sha256)
"""
