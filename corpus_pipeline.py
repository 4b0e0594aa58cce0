"""Clean a document corpus for language-model training, from raw rows to packed sequences.

`run(spark, folder)` reads `documents` (doc_id, text and any further columns) and applies
STAGES in turn. Each stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowpairs.llm.exact import exact_duplicates
from glowpairs.llm.langid import identify, train
from glowpairs.llm.packing import pack_documents
from glowpairs.llm.pii import find_personal_data, mask
from glowpairs.llm.simhash import near_duplicates
from glowpairs.plans.storage import materialize, scratch_path


def _row_key() -> Column:
    """Tells texts apart that share an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _keyed(docs: DataFrame, key: Column) -> DataFrame:
    """`_key, doc_id, text, _others`: all other columns lie in a struct, where no name can clash."""
    return docs.select(key.alias("_key"), "doc_id", "text",
                       F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def _restored(keyed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns that `docs` had before `_keyed`."""
    return keyed.select(*[F.col("text") if c == "text" else F.col("_others").getField(c).alias(c) for c in docs.columns])


def _without(spark: SparkSession, keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose `_key` isn't dropped, and only one of those that repeat id and text."""
    repeated = materialize(keyed.groupBy("_key").count().where("count > 1").select("_key"),
                           scratch_path(spark, "repeated"))
    rest = keyed.join(dropped, "_key", "left_anti")
    if repeated.isEmpty():
        return rest
    return rest.join(repeated, "_key", "left_anti").unionByName(
        rest.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and label those that have no `lang`.

    Null texts and texts without letters are dropped. The others get the predicted language where
    `lang` is null; it stays null if no row has a language to learn from.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = _keyed(docs, F.xxhash64("text"))
    told = materialize(identify(keyed, model, id_col="_key").select(F.col("doc_id").alias("_key"), "lang_pred"),
                       scratch_path(spark, "languages"))
    kept = keyed.join(told.where("lang_pred = 'und'"), "_key", "left_anti")
    # Only texts without a language are shuffled to meet their prediction.
    unlabelled = kept.where("_others.lang is null").join(told.dropDuplicates(["_key"]), "_key")
    filled = unlabelled.withColumn("_others", F.col("_others").withField("lang", F.col("lang_pred"))).drop("lang_pred")
    return _restored(kept.where("_others.lang is not null").unionByName(filled), docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the largest id, of those with equal texts."""
    keyed = _keyed(docs, _row_key())
    dropped = exact_duplicates(keyed, id_col="_key").where("not kept").select(F.col("doc_id").alias("_key"))
    return _restored(_without(spark, keyed, dropped), docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    keyed = _keyed(docs, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed, id_col="_key").select(F.col("doc_id").alias("_key"), "component_id")
    members = materialize(groups.distinct().join(keyed.select("_key", "doc_id").distinct(), "_key"),
                          scratch_path(spark, "members"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._key")
    return _restored(_without(spark, keyed, members.join(kept, "_key", "left_anti").select("_key")), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by their kind in brackets."""
    keyed = _keyed(docs, _row_key())
    found = (find_personal_data(keyed, id_col="_key").where("size(spans) > 0").dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("_key"), F.col("spans").alias("_personal")))
    text = F.when(F.col("_personal").isNull(), F.col("text")).otherwise(mask(F.col("text"), F.col("_personal")))
    return _restored(keyed.join(found, "_key", "left").withColumn("text", text), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 1,024 tokens: the token ids of its pieces,
    and where each piece lies."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2,
                          keep_ids=True)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_content),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
