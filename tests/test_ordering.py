"""Global and per-key numbering without single-partition windows, against plain windows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rigwatch.operators.ordering import numbered, top_k

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
        st.integers(0, 5),
        st.integers(0, 10_000),
    ),
    min_size=0,
    max_size=60,
    unique_by=lambda r: r[2],
)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_positions_equal_a_global_row_number(spark, data):
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in numbered(df, order).collect()}
    want = {r.id: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows)
def test_numbers_per_key_equal_a_row_number(spark, data):
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(3)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.seq for r in numbered(df, order, "seq", ["k"]).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {r.id: r.s for r in df.withColumn("s", F.row_number().over(w)).collect()}
    assert got == want


@pytest.mark.parametrize("parts", ["8", "200"])
def test_positions_of_many_rows_are_never_shared(spark, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        df = spark.range(300_000).select("id", F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 50).alias("extra"))
        found = numbered(df, [F.col("v").asc()])
        want = df.withColumn("want", F.row_number().over(Window.orderBy("v"))).select("id", "want")
        assert found.join(want, "id").where("position = want").count() == 300_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_moment_with_very_many_rows_is_spread_over_tasks(spark):
    df = spark.range(100_000).select(F.lit("m").alias("k"), F.lit(0).alias("t"), F.col("id").alias("src_order"))
    found = numbered(df, [F.col("t").asc(), F.col("src_order").asc()], "seq", ["k"])
    assert found.where("seq = src_order + 1").count() == 100_000
    assert max(spark.read.parquet(f).count() for f in found.inputFiles()) < 40_000


def test_top_k_numbers_the_head(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "v int, id int").repartition(4)
    head = top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).orderBy("rank").collect()
    assert [(r.rank, r.v, r.id) for r in head] == [(1, 6, 6), (2, 6, 13), (3, 6, 20), (4, 6, 27), (5, 6, 34)]
