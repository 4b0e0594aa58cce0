"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Letters and all bytes of non-ASCII characters are symbols of their own; 0 is all the rest.
SYMBOLS = 155
SYMBOL_OF = np.zeros(256, np.int64)
SYMBOL_OF[ord("a"):ord("z") + 1] = np.arange(1, 27)
SYMBOL_OF[128:] = np.arange(27, SYMBOLS)
ORDER = 3
BLOCK = 1 << 20


def symbols(text: str) -> np.ndarray:
    """Symbols of the lower-cased text, after ORDER zeros as the first contexts."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    return np.concatenate([np.zeros(ORDER, np.int64), SYMBOL_OF[data]])


def grams(s: np.ndarray) -> np.ndarray:
    """Each position's symbol with the ORDER symbols before it, as one number."""
    return ((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:]


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths in bits: `bits[node_of[context] * SYMBOLS + symbol, language]`."""

    languages: list[str]
    node_of: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, gram: np.ndarray,
            count: np.ndarray) -> LanguageModel:
        """Build each language's context tree from its counts of `grams`.

        A symbol unseen in a context costs an escape (method C: as likely as the number of
        distinct symbols seen there) plus its cost in the context one byte shorter. Every
        context leads to the longest context that any language has seen.
        """
        n = len(languages)
        chance = np.full((1, SYMBOLS, n), 1 / SYMBOLS)
        tables, node_of, nodes = [], np.zeros(1, np.int64), 0
        for order in range(ORDER + 1):
            short = gram % SYMBOLS ** (order + 1)
            context = short // SYMBOLS
            seen, row = np.unique(context, return_inverse=True)
            counts = np.zeros((len(seen), SYMBOLS, n))
            np.add.at(counts, (row, short % SYMBOLS, language), count)
            distinct = (counts > 0).sum(axis=1, keepdims=True)
            total = counts.sum(axis=1, keepdims=True) + distinct
            if order:
                parent = chance[node_of[seen % SYMBOLS ** (order - 1)] - first]
                known = node_of[seen % SYMBOLS ** (order - 1)] >= first
                assert known.all()  # a seen context's shorter contexts were seen as well
            else:
                parent = chance[np.zeros(len(seen), np.int64)]
            escape = np.where(total > 0, distinct / np.maximum(total, 1), 1)
            chance = np.where(counts > 0, counts / np.maximum(total, 1), escape * parent)
            tables.append(chance)
            node_of = np.tile(node_of, SYMBOLS) if order else np.zeros(1, np.int64)
            first, nodes = nodes, nodes + len(seen)
            node_of[seen] = first + np.arange(len(seen))
        bits = -np.log2(np.concatenate(tables)).astype(np.float32)
        return cls(languages, node_of.astype(np.int32), bits.reshape(-1, n))

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's statistics need for the whole text."""
        s = symbols(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(s) - ORDER, BLOCK):
            part = s[at:at + BLOCK + ORDER]
            context = (part[:-3] * SYMBOLS + part[1:-2]) * SYMBOLS + part[2:-1]
            total += self.bits[self.node_of[context] * np.int64(SYMBOLS) + part[3:]].sum(
                axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code and its posterior probability."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return "und", 0.0
        length = self.code_lengths(text)
        best = int(length.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(length[best] - length, -1000)).sum())


def train(docs: DataFrame, rows_per_language: int = 2000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on at most `rows_per_language` whole documents of each language.

    The documents with the smallest hashes of their ids are taken, so the sample does not
    depend on partitions or on how often the job runs. Rows without text or language are
    ignored. Byte sequences are counted in the tasks; what reaches the driver is bounded by
    the sample.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = (labelled.select("id", "lang").withColumn("rank", rank)
              .where(F.col("rank") <= rows_per_language).select("id", "lang").distinct())

    def count(batches):
        for batch in batches:
            by: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                by.setdefault(lang, []).append(grams(symbols(text.as_py())))
            for lang, found in by.items():
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(gram), pa.string()),
                                       "gram": gram, "n": n})

    counts = (labelled.join(F.broadcast(chosen), ["id", "lang"], "left_semi").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(counts["lang"].unique().to_pylist())
    if not languages:
        return LanguageModel([], np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    code = {lang: i for i, lang in enumerate(languages)}
    return LanguageModel.fit(languages, np.array([code[x] for x in counts["lang"].to_pylist()]),
                             counts["gram"].to_numpy(), counts["n"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Predict each document's language from its whole text alone.

    Texts that are null or hold no letter are `und` with score 0, as is everything under a
    model without languages. Repeated rows give repeated results; other columns are ignored.

    Returns `doc_id, lang_pred, score`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "lang_pred": pa.array([x for x, _ in found], pa.string()),
                                   "score": pa.array([x for _, x in found], pa.float64())})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """Each document's predicted language, and whether it was held out of the training."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                        "lang_pred", "score")
