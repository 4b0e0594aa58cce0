"""Whole-build laws, restart and upsert behaviour, and the restartable streams."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowpairs.operators.validation import validate_dataset
from glowpairs.plans import build as bd
from glowpairs.plans import storage
from glowpairs.plans import tables as t
from glowpairs.schemas import PAIR_NAMES
from glowpairs.streaming import feed as sfeed
from glowpairs.streaming import reviews as srev


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_build_laws(spark, base):
    pairs = bd.build_dataset(t.raw_reviews(spark, base), t.raw_catalog(spark, base)).persist()
    prof = t._profiles(spark, base)
    n_products = prof.count()
    no_quote = prof.where(F.col("top_pos").isNull() & F.col("top_neg").isNull()).count()
    assert pairs.count() == 3 * n_products - no_quote
    checks = {r.check: r.violations for r in validate_dataset(pairs).collect()}
    assert all(v == 0 for v in checks.values()), checks
    assert pairs.where(F.col("text").isNull()).count() == 0
    pairs.unpersist()


def test_build_is_stable_under_repartitioning(spark, base):
    a = bd.build_dataset(t.raw_reviews(spark, base), t.raw_catalog(spark, base))
    b = bd.build_dataset(t.raw_reviews(spark, base).repartition(5), t.raw_catalog(spark, base).repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())


def test_run_resumes_and_matches(spark, base):
    out = storage.scratch_path(spark, "t-run")
    work = f"{out}/_work"
    rv, ct = f"{base}/reviews.parquet", f"{base}/product_meta.parquet"
    assert bd.run(spark, rv, ct, out, work=work, fmt="parquet", until="profiles") is None
    res = bd.run(spark, rv, ct, out, work=work, fmt="parquet")
    direct = bd.build_dataset(t.raw_reviews(spark, base), t.raw_catalog(spark, base))
    assert sorted(res.pairs.select(*PAIR_NAMES, "split").collect()) == sorted(direct.collect())
    funnel = {r.stage: r.rows for r in res.funnel.collect()}
    assert funnel["pairs"] == direct.count() and funnel["reviews_loaded"] == 6120
    # the resumed run's counts, read back from its stage markers, equal a fresh funnel
    fresh = bd.stage_funnel(t.raw_reviews(spark, base), t.raw_catalog(spark, base))
    assert sorted(res.funnel.collect()) == sorted(fresh.collect())


def test_run_notices_added_reviews_and_a_catalog_that_appears(spark, base):
    root = storage.scratch_path(spark, "t-inputs")
    reviews = t.raw_reviews(spark, base, arrival=False).drop("arrived_at").persist()
    half = F.pmod(F.xxhash64("parent_asin"), F.lit(2)) == 0
    to_json = lambda df, path, mode="append": df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    build = lambda: bd.run(spark, f"{root}/reviews", f"{root}/catalog", f"{root}/out")
    rows = lambda pairs: sorted(pairs.select(*PAIR_NAMES, "split").collect())
    to_json(reviews.where(half), f"{root}/reviews")
    first = rows(build().pairs)
    to_json(reviews.where(~half), f"{root}/reviews")
    second = build()
    assert len(rows(second.pairs)) > len(first)
    assert rows(second.pairs) == rows(bd.build_dataset(reviews, None))
    report = {(r.report, r.item): r for r in spark.read.parquet(f"{root}/out/report").collect()}
    assert {r for r, _ in report} == {"type", "split", "skin_type", "budget", "output_words", "rating", "review_count", "verified_pct"}
    assert sum(r.pairs for (name, _), r in report.items() if name == "type") == second.pairs.count()
    to_json(t.raw_catalog(spark, base), f"{root}/catalog")
    assert rows(build().pairs) == rows(bd.build_dataset(reviews, t.raw_catalog(spark, base)))
    reviews.unpersist()


def test_stream_clean_reviews_restart(spark, base):
    reviews = t.raw_reviews(spark, base)
    src = storage.scratch_path(spark, "t-stream-src")
    out = storage.scratch_path(spark, "t-stream-out")
    cut = reviews.approxQuantile("timestamp", [0.5], 0.0)[0]
    parts = [reviews.where(F.col("timestamp") < cut), reviews.where(~(F.col("timestamp") < cut)
                                                                   | F.col("timestamp").isNull())]

    def start():
        s = spark.readStream.schema(reviews.schema).option("maxFilesPerTrigger", 1).parquet(src)
        return srev.stream_clean_reviews(s, f"{out}/clean", f"{out}/ck", profile_table=f"{out}/prof")

    parts[0].coalesce(1).write.mode("append").parquet(src)
    start().awaitTermination()
    start().awaitTermination()  # nothing new: a restart must not repeat rows
    parts[1].coalesce(1).write.mode("append").parquet(src)
    start().awaitTermination()
    got = srev.read_clean_table(spark, f"{out}/clean")
    keys = got.groupBy("product_id", "clean_text").count()
    assert keys.where("count > 1").count() == 0
    assert got.count() == t._clean(spark, base).count()
    prof = {r.product_id: r.review_count for r in srev.read_profiles(spark, f"{out}/prof").collect()}
    per = {r.product_id: r["count"] for r in got.groupBy("product_id").count().collect()}
    assert prof == per


def test_stream_keeps_first_arrival_per_key(spark):
    import datetime as dt
    from glowpairs.schemas import REVIEW_SCHEMA
    words = " ".join(f"w{i}" for i in range(25))
    t0 = dt.datetime(2024, 1, 1)

    def row(pid, text, arrive, user, rating=5.0, votes=1):
        return (rating, "t", text, "[]", pid, pid, user, 1, votes, True, t0 + dt.timedelta(minutes=arrive))

    # made-up reviews in two arrival-ordered batches
    first = [row("P1", words, 5, "u-late"), row("P1", words, 1, "u-early"),
             row("P1", words + " more", 2, "u-other"), row("P2", "too short", 1, "u-short"),
             row(None, words, 1, "u-noid"), row("P3", "&lt;b&gt;" + words, 3, "u-html", None, None)]
    second = [row("P1", words, 0, "u-second-batch-earlier"), row("P2", words, 9, "u-p2"),
              row("P3", "<b>" + words, 10, "u-html-again")]
    schema = T.StructType(list(REVIEW_SCHEMA.fields) + [T.StructField("arrived_at", T.TimestampType())])
    src = storage.scratch_path(spark, "t-first-src")
    out = storage.scratch_path(spark, "t-first-out")

    def start():
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        return srev.stream_clean_reviews(s, f"{out}/clean", f"{out}/ck")

    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    start().awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    start().awaitTermination()
    got = {(r.product_id, r.clean_text): r for r in srev.read_clean_table(spark, f"{out}/clean").collect()}
    assert set(got) == {("P1", words), ("P1", words + " more"), ("P3", words), ("P2", words)}
    assert got[("P1", words)].user_id == "u-early"      # earliest within its batch; the later
    assert got[("P1", words + " more")].user_id == "u-other"  # batch's earlier copy is dropped
    assert got[("P3", words)].user_id == "u-html"       # the markup copy decodes to the same text
    assert got[("P3", words)].rating == 3.0 and got[("P3", words)].helpful_vote == 0
    assert got[("P2", words)].user_id == "u-p2"


def test_feed_ingest_stream(spark, base):
    lines = t.table(spark, base, "feed_lines")
    src = storage.scratch_path(spark, "t-feed-src")
    out = storage.scratch_path(spark, "t-feed-out")
    lines.coalesce(1).write.parquet(src)
    s = spark.readStream.schema(lines.schema).parquet(src)
    sfeed.ingest_review_feed(s, f"{out}/raw", f"{out}/bad", f"{out}/ck").awaitTermination()
    raw = sfeed.read_partitioned(spark, f"{out}/raw")
    bad = sfeed.read_partitioned(spark, f"{out}/bad")
    judged = t.validate_review_feed(spark, base).where("feed = 'reviews'")
    nonblank = t.read_reviews(spark, base).count()
    assert raw.count() == judged.where("ok").count()
    assert raw.count() + bad.count() == nonblank


def test_stream_state_holds_no_review_text(spark):
    """Two streams of made-up reviews, one with texts a hundred times as long, keep equal states."""
    import datetime as dt

    def state_bytes(words):
        src, out = storage.scratch_path(spark, "t-state-src"), storage.scratch_path(spark, "t-state")
        text = F.concat_ws(" ", F.col("id").cast("string"), F.lit(" ".join(["word"] * words)))
        (spark.range(200).select(
            F.lit(5.0).cast("float").alias("rating"), text.alias("text"), F.lit("A").alias("asin"), F.lit("P").alias("parent_asin"),
            F.lit("u").alias("user_id"), F.lit(1).cast("long").alias("timestamp"), F.lit(None).cast("int").alias("helpful_vote"),
            F.lit(None).cast("boolean").alias("verified_purchase"), F.lit(dt.datetime(2024, 1, 1)).alias("arrived_at"))
         .write.parquet(src))
        query = srev.stream_clean_reviews(spark.readStream.schema(spark.read.parquet(src).schema).parquet(src),
                                          f"{out}/clean", f"{out}/ck")
        query.awaitTermination()
        assert srev.read_clean_table(spark, f"{out}/clean").count() == 200
        state = next(p.stateOperators[0] for p in query.recentProgress if p.numInputRows)
        assert 0 < state.numRowsTotal <= 200
        return sum(size for path, size, _ in storage.signature(spark, f"{out}/ck/state") if path.endswith(".delta"))

    short, long = state_bytes(30), state_bytes(3000)
    assert 0 < long <= short * 1.05


def test_earliest_record_of_repeated_keys():
    import pandas as pd

    from glowpairs.streaming.reviews import _earliest
    rows = [(b"a", 2, 9), (b"b", 5, 1), (b"a", 1, 3), (b"a", 1, 4)]
    frame = pd.DataFrame(rows, columns=["key", "arrived_at", "helpful_vote"]).assign(
        rating=3.0, verified_purchase=False, user_id="u", timestamp=0)
    found = _earliest(frame)
    assert sorted(zip(found["key"], found["arrived_at"], found["helpful_vote"])) == [(b"a", 1, 4), (b"b", 5, 1)]
    alone = frame.iloc[:2]
    assert _earliest(alone) is alone


def test_batches_keep_the_earliest_record_of_a_key_in_arrow():
    import pyarrow as pa

    from glowpairs.streaming.reviews import _earliest_per_batch
    rows = [(b"a", 2, 9, "late"), (b"b", 5, 1, "alone"), (b"a", 1, 3, "few votes"), (b"a", 1, 4, "first")]
    batch = pa.RecordBatch.from_pylist([
        {"key": k, "arrived_at": at, "helpful_vote": votes, "clean_text": text, "rating": 3.0, "verified_purchase": False,
         "user_id": None, "timestamp": None} for k, at, votes, text in rows])
    found, = _earliest_per_batch(iter([batch]))
    assert sorted(found["clean_text"].to_pylist()) == ["alone", "first"]
    alone, = _earliest_per_batch(iter([batch.slice(0, 2)]))
    assert alone.equals(batch.slice(0, 2))
