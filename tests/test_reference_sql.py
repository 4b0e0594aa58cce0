"""Every job with reference SQL agrees with DuckDB on the sf0.01 and odd tables."""

import os

import duckdb
import pytest

from glowpairs.plans import tables
from glowpairs.sql import oracle_queries

from .compare import diff, duck_views

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = os.path.normpath(os.path.join(data_dir, folder))
    if folder == "odd" and not os.path.isdir(base):
        pytest.skip("no odd tables")
    got = getattr(tables, name)(spark, base).collect()
    con = duckdb.connect()
    duck_views(con, base)
    want = con.execute(oracle_queries()[name]).fetchall()
    assert diff(got, want) == ""


HOT_JOBS = ["clean_reviews", "product_profiles", "rank_quotes", "select_clean_positives",
            "product_context", "stage_funnel"]


@pytest.fixture(scope="module")
def hot_tables(spark, data_dir, tmp_path_factory):
    """The sf0.01 tables with one made-up product that holds half of all reviews: every
    review is copied onto it, and it gets one in-domain listing."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F
    src = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path_factory.mktemp("hot"))
    reviews = pq.read_table(f"{src}/reviews.parquet")
    copy = reviews.set_column(reviews.schema.get_field_index("parent_asin"), "parent_asin",
                              pa.array(["HOTPRODUCT"] * reviews.num_rows, pa.string()))
    pq.write_table(pa.concat_tables([reviews, copy]), f"{out}/reviews.parquet")
    meta = pq.read_table(f"{src}/product_meta.parquet")
    row = meta.slice(0, 1).to_pylist()[0]
    row.update(parent_asin="HOTPRODUCT", title="Hydrating face serum for dry skin", price="24.99")
    pq.write_table(pa.concat_tables([meta, pa.Table.from_pylist([row], meta.schema)]),
                   f"{out}/product_meta.parquet")
    n = spark.read.parquet(f"{out}/reviews.parquet").where(F.col("parent_asin") == "HOTPRODUCT").count()
    assert n == reviews.num_rows
    return out


@pytest.mark.parametrize("name", HOT_JOBS)
def test_hot_product_matches_reference_sql(spark, hot_tables, name):
    got = getattr(tables, name)(spark, hot_tables).collect()
    con = duckdb.connect()
    duck_views(con, hot_tables, ("reviews", "product_meta"))
    want = con.execute(oracle_queries()[name]).fetchall()
    assert diff(got, want) == ""
    if name == "product_profiles":
        hot = [r for r in got if r.product_id == "HOTPRODUCT"]
        assert len(hot) == 1 and hot[0].review_count > 1000
