"""Physical plans: the shuffle budget of the build, pruned scans and no row-at-a-time Python."""

import os
import re

from glowpairs.functions.layout import spread
from glowpairs.operators import reviews as rev
from glowpairs.plans import build as bd
from glowpairs.plans import tables as t


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_plan_budget(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    plan = _plan(bd.build_dataset(t.raw_reviews(spark, base), t.raw_catalog(spark, base)))
    # review dedup, product roll-up and catalog dedup; the join reuses their partitioning
    # or broadcasts the catalog
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3
    assert "BatchEvalPython" not in plan
    assert "collect_list" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_review_scan_is_pruned(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    plan = _plan(t.clean_reviews(spark, base))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("images" not in s and "title" not in s for s in scans)


def test_split_selection_needs_no_shuffle(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    plan = _plan(t.select_split(spark, base))
    assert "Exchange" not in plan


def test_top_quotes_use_group_limit(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    plan = _plan(t.rank_quotes(spark, base))
    assert "WindowGroupLimit" in plan


def test_every_profile_shuffle_is_combined_first(spark, data_dir):
    # a key holding a third of all rows must reach its reducer as one partial buffer per
    # map task, so every hash shuffle sits directly on a partial aggregate
    base = os.path.join(data_dir, "sf0.01")
    lines = _plan(t.product_profiles(spark, base)).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 3
    for i in shuffles:
        assert "Aggregate" in lines[i + 1] and "partial_" in lines[i + 1], lines[i + 1]


def test_long_texts_are_cleaned_once_per_row(spark):
    reviews = spark.createDataFrame([("p", " <b>a  b</b> "), ("p", " <i> "), ("p", None)], "product_id string, text string")
    kept = rev.filter_min_words(rev.drop_unusable_reviews(rev.clean_review_text(reviews)), 2)
    assert [tuple(r) for r in kept.select("clean_text", "word_count").collect()] == [("a b", 2)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<[^>]+>") == 1 and plan.count("split(") == 1


def test_build_looks_up_phrases_while_cleaning(spark, data_dir):
    # a substring test per phrase would name each phrase in the plan and read every text that often
    base = os.path.join(data_dir, "sf0.01")
    plan = _plan(bd.build_dataset(t.raw_reviews(spark, base), t.raw_catalog(spark, base)))
    assert "greasy skin" not in plan and "counterfeit" not in plan


def test_spreading_a_join_of_many_files_runs_nothing(spark, tmp_path):
    spark.range(100).repartition(8).write.parquet(f"{tmp_path}/many")
    many = spark.read.parquet(f"{tmp_path}/many")
    joined = many.join(many.hint("merge"), "id", "left_semi")
    spark.sparkContext.setJobGroup("spread", "spread")
    try:
        spread(joined, min_partitions=8)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
