"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an input that has fewer partitions than the cluster has cores.

    Large inputs are split by the file scan already and pass unchanged; a small table in
    one file (a single scan task) is spread so that the per-row text work that follows
    runs on every core instead of one. Spark has to run the joins and groupings of `df` to
    tell its partitions, so a table of many files is not asked for them.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= want:
        return df
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def with_columns_once(df: DataFrame, cols: dict) -> DataFrame:
    """Add columns computed exactly once per row, however often later filters use them.

    Catalyst pushes a filter below the projection that defines the columns it reads and
    substitutes their definitions, so an expensive expression (a chain of regular
    expressions over long text) would run once in the filter and again in the projection.
    A generator is a node filters on its output cannot pass, so the columns are produced
    by `inline` of a one-element array.
    """
    from pyspark.sql import functions as F
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in cols.items()]))))
