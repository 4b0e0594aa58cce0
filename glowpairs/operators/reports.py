"""Report tables of a dataset: pair counts, label counts, split sizes and histograms.

Histograms are computed on the executors: a one-row aggregate gives the value range (the
only thing the Spark driver sees), each row gets its bin index from the bin edges, and
a partial aggregate counts the bins. Empty bins are filled from a B-row range table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import PAIR_TYPES, SPLITS
from ..plans.storage import materialize, scratch_path
from .training import gate_columns, gate_condition


def pair_type_counts(pairs: DataFrame, types: tuple[str, ...] = PAIR_TYPES) -> DataFrame:
    """Count and percentage per pair type (0 for a missing one) plus a 'total' row."""
    spark = pairs.sparkSession
    counts = pairs.groupBy("type").agg(F.count(F.lit(1)).alias("count"))
    known = spark.createDataFrame([(t, i) for i, t in enumerate(types)], "type string, ord int")
    per_type = known.join(counts, "type", "left").select(
        "type", "ord", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    total = pairs.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("total").alias("type"), F.lit(len(types)).alias("ord"), "count")
    both = per_type.unionByName(total)
    # the frame has four rows, so a window over all of them is free
    tot = F.max(F.when(F.col("type") == "total", F.col("count"))).over(Window.partitionBy())
    return (both.withColumn("pct", F.when(tot > 0, F.col("count") / tot * 100))
            .orderBy("ord").select("type", "count", "pct"))


def top_skin_types(pairs: DataFrame, k: int = 6) -> DataFrame:
    counts = (pairs.where(F.col("skin_type").isNotNull())
              .groupBy("skin_type").agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.col("count").desc(), F.col("skin_type").asc()).limit(k))
    w = Window.orderBy(
        F.col("count").desc(), F.col("skin_type").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "skin_type", "count")


def budget_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("budget").agg(F.count(F.lit(1)).alias("count"))


def split_sizes(pairs: DataFrame) -> DataFrame:
    """Pairs and share per split, before and after the fine-tune gate."""
    gated = gate_condition()
    per = (gate_columns(pairs).groupBy("split")
           .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(gated).alias("gated")))
    allw = Window.partitionBy()
    tp, tg = F.sum("pairs").over(allw), F.sum("gated").over(allw)
    return per.select("split", "pairs", F.when(tp > 0, F.col("pairs") / tp * 100).alias("pct"),
                      "gated", F.when(tg > 0, F.col("gated") / tg * 100).alias("gated_pct"))


def profile_values(pairs: DataFrame, fields=("type", "skin_type", "budget"),
                   share_field: str = "budget") -> DataFrame:
    """Row count, value counts of each field, and shares of the share field."""
    stacked = pairs.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    rows = pairs.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("rows").alias("field"), F.lit(None).cast("string").alias("value"), "count")
    n = F.max(F.when(F.col("field") == "rows", F.col("count"))).over(Window.partitionBy())
    return (counts.unionByName(rows)
            .withColumn("share", F.when((F.col("field") == share_field) & (n > 0),
                                        F.col("count") / n)))


def histogram(values: DataFrame, col: str, bins: int,
              extra: tuple[Column, ...] = ()) -> tuple[DataFrame, dict]:
    """Counts per bin 0..bins-1 with edges; the range is min to max (widened by 0.5 when
    equal) and the last bin is closed. Returns the table and the range statistics, which
    include the `extra` aggregates, computed in the same pass as the range."""
    spark: SparkSession = values.sparkSession
    v = F.col(col).cast("double")
    st = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n"),
                    *extra).first()
    schema = "bin int, lo double, hi double, count bigint"
    if st is None or st["n"] == 0:
        return spark.createDataFrame([], schema), {"n": 0}
    edges = _edges(float(st["lo"]), float(st["hi"]), bins)
    interior = F.array(*[F.lit(e) for e in edges[1:bins]])
    idx = F.size(F.filter(interior, lambda e: e <= v))
    counts = (values.where(v.isNotNull()).select(idx.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    frame = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)],
                                  "bin int, lo double, hi double")
    out = (frame.join(counts, "bin", "left")
           .select("bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
           .orderBy("bin"))
    return out, {**st.asDict(), "lo": edges[0], "hi": edges[-1]}


def _edges(lo: float, hi: float, bins: int) -> list[float]:
    """Bin edges from lo to hi, widened by 0.5 on each side when both are equal."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    return [lo + i * width for i in range(bins)] + [hi]


def rating_histogram(profiles: DataFrame, bins: int = 40) -> DataFrame:
    hist, st = histogram(profiles, "avg_rating", bins, (F.avg("avg_rating").alias("mean"),))
    return hist.withColumn("mean_rating", F.lit(st.get("mean")).cast("double"))


def review_count_histogram(profiles: DataFrame, bins: int = 40, clip: int = 100) -> DataFrame:
    vals = profiles.select(F.least(F.col("review_count"), F.lit(clip)).alias("v"))
    return histogram(vals, "v", bins)[0]


def answer_words(output: Column) -> Column:
    """Words of an answer split on the single space character only ('' gives 1)."""
    return F.size(F.split(output, " "))


def output_length_histogram(pairs: DataFrame, bins: int = 40, clip: int = 300) -> DataFrame:
    words = pairs.where(F.col("output").isNotNull()).select(answer_words(F.col("output")).alias("w"))
    vals = words.select("w", F.least(F.col("w"), F.lit(clip)).alias("v"))
    # the exact median keeps one count per distinct length, which is small for word counts
    hist, st = histogram(vals, "v", bins, (F.median("w").alias("median"),))
    return hist.withColumn("median_words", F.lit(st.get("median")).cast("double"))


def verified_histogram(profiles: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(profiles, "verified_pct", bins)[0]


#: Histograms of the dataset report: what is counted, bins, the value from which on all are one,
#: and the figure given beside the bins.
HISTOGRAMS = {"output_words": ("pairs", 40, 300, "median"), "rating": ("products", 40, None, "mean"),
              "review_count": ("products", 40, 100, None), "verified_pct": ("products", 30, None, None)}


def _value_counts(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """`report, item, n`: how often each value of each column occurs, in one pass."""
    values = df.select(*[c.alias(name) for name, c in columns.items()])
    sets = values.groupingSets([[F.col(c)] for c in columns], *columns).agg(
        F.count("*").alias("n"), *[F.grouping(c).alias(f"no_{c}") for c in columns])
    used = [F.when(F.col(f"no_{c}") == 0, F.struct(F.lit(c).alias("report"), F.col(c).cast("string").alias("item"))) for c in columns]
    return sets.select(F.coalesce(*used).alias("u"), "n").select("u.*", "n")


def dataset_report(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """All figures of a dataset in one table: pairs per type, split, skin type and budget, and
    the histograms of answer length, mean rating, review count and verified share.

    `pairs` and `profiles` are read once each. What is left of them, one row per distinct value, is
    written and gives all figures.
    """
    spark = pairs.sparkSession
    counts = _value_counts(pairs, {"type": F.col("type"), "split": F.col("split"), "skin_type": F.col("skin_type"),
                                   "budget": F.col("budget"), "output_words": answer_words(F.col("output"))})
    counts = materialize(counts.unionByName(_value_counts(profiles, {
        "rating": F.col("avg_rating").cast("double"), "review_count": F.col("review_count"),
        "verified_pct": F.col("verified_pct")})), scratch_path(spark, "value-counts"))

    known = [("type", t) for t in PAIR_TYPES] + [("split", s) for s in SPLITS]
    total = F.sum(F.when(F.col("report") == "type", F.col("n"))).over(Window.partitionBy())
    # These are a handful of rows: the labels that occur, and the known ones.
    labels = (counts.where(F.col("report").isin("type", "split", "budget") | ((F.col("report") == "skin_type") & F.col("item").isNotNull()))
              .unionByName(spark.createDataFrame([(*k, 0) for k in known], "report string, item string, n long"))
              .groupBy("report", "item").agg(F.sum("n").alias("n")).withColumn("total", total))
    share = F.when(F.col("report").isin("type", "split") & (F.col("total") > 0), F.col("n") / F.col("total") * 100)
    listed = F.col("report").isin("skin_type", "budget") | F.struct("report", "item").isin(
        [F.struct(F.lit(r), F.lit(i)) for r, i in known])
    items = labels.where(listed).select("report", "item", F.col("n").alias("pairs"), share.alias("pct"))

    value = F.col("item").cast("double")
    numbers = counts.where(F.col("report").isin(*HISTOGRAMS) & F.col("item").isNotNull())
    clip = F.coalesce(*[F.when(F.col("report") == r, F.least(value, F.lit(float(h[2])))) for r, h in HISTOGRAMS.items() if h[2]], value)
    numbers = numbers.select("report", "n", value.alias("value"), clip.alias("clipped"))
    ranges = numbers.groupBy("report").agg(
        F.min("clipped").alias("lo"), F.max("clipped").alias("hi"), F.percentile("value", 0.5, F.col("n")).alias("median"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")).collect()
    frame, place = [], F.lit(None).cast("int")
    for r in ranges:
        _, bins, _, center = HISTOGRAMS[r.report]
        edges = _edges(r.lo, r.hi, bins)
        frame += [(r.report, i, edges[i], edges[i + 1], r[center] if center else None) for i in range(bins)]
        inner = F.array(*[F.lit(e) for e in edges[1:bins]])
        place = F.when(F.col("report") == r.report, F.size(F.filter(inner, lambda e: e <= F.col("clipped")))).otherwise(place)
    binned = numbers.groupBy("report", place.alias("bin")).agg(F.sum("n").alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    of_pairs = F.col("report").isin(*[r for r, h in HISTOGRAMS.items() if h[0] == "pairs"])
    bars = (spark.createDataFrame(frame, "report string, bin int, lo double, hi double, center double")
            .join(binned, ["report", "bin"], "left")
            .select("report", F.col("bin").cast("string").alias("item"), F.when(of_pairs, n).alias("pairs"),
                    F.when(~of_pairs, n).alias("products"), "lo", "hi", "center"))
    return items.unionByName(bars, allowMissingColumns=True).select(
        "report", "item", "pairs", "pct", "products", "lo", "hi", "center")


def approx_output_length_median(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and an approximate median (rank error about 1/accuracy) of answer words,
    from one mergeable sketch per task."""
    words = pairs.where(F.col("output").isNotNull()).select(answer_words(F.col("output")).alias("w"))
    return words.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("w", 0.5, accuracy).cast("double").alias("median_words"))
