"""Column expressions: shard rule, object names, labels, lengths, vector maths."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from captionprep.functions.shards import (
    build_object_name,
    contiguous_shard,
    parse_object_name,
    shards_for_size,
)
from captionprep.functions.text import code_point_length, millions_label
from captionprep.functions.vectors import dot_product, has_nan, l2_norm


def brute_shards(n: int, k: int) -> list[int]:
    """Shard of each position when n rows are cut into k contiguous near-equal runs."""
    out = []
    q, r = divmod(n, k)
    sizes = [q + 1] * r + [q] * (k - r)
    for s, size in enumerate(sizes):
        out += [s] * size
    return out


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=1, max_value=400), st.integers(min_value=1, max_value=50))
def test_contiguous_shard_matches_brute_force(spark, n, k):
    df = spark.range(n).select("id", contiguous_shard("id", F.lit(n), F.lit(k)).alias("s"))
    got = [r.s for r in df.orderBy("id").collect()]
    assert got == brute_shards(n, k)


def test_ten_rows_three_shards(spark):
    got = [r.s for r in spark.range(10).select(contiguous_shard("id", F.lit(10), F.lit(3)).alias("s")).collect()]
    assert got == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_fewer_rows_than_shards(spark):
    got = [r.s for r in spark.range(5).select(contiguous_shard("id", F.lit(5), F.lit(360)).alias("s")).collect()]
    assert got == [0, 1, 2, 3, 4]


def test_shards_for_size_has_a_floor_of_one(spark):
    row = spark.range(1).select(
        shards_for_size(F.lit(3), 5).alias("a"),
        shards_for_size(F.lit(11), 5).alias("b"),
        shards_for_size(F.lit(149_999), 50_000).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (1, 2, 2)


def test_object_names_parse_and_rebuild(spark):
    names = [
        "a.parquet_0.parquet", "data.parquet_12.parquet", "_SUCCESS", "x_3.parquet.tmp",
        "x_final.parquet", "x_99999999999.parquet", "old-a.parquet_1.parquet", "a_b_7.parquet",
    ]
    df = spark.createDataFrame([(n,) for n in names], "o string")
    f, s = parse_object_name("o")
    rows = {r.o: (r.f, r.s, r.back) for r in df.select(
        "o", f.alias("f"), s.alias("s"), build_object_name(f, s).alias("back")).collect()}
    assert rows["a.parquet_0.parquet"] == ("a.parquet", 0, "a.parquet_0.parquet")
    assert rows["data.parquet_12.parquet"][:2] == ("data.parquet", 12)
    assert rows["a_b_7.parquet"][:2] == ("a_b", 7)
    assert rows["old-a.parquet_1.parquet"][:2] == ("old-a.parquet", 1)
    for bad in ["_SUCCESS", "x_3.parquet.tmp", "x_final.parquet", "x_99999999999.parquet"]:
        assert rows[bad] == (None, None, None)


def test_millions_label(spark):
    df = spark.createDataFrame([(999_999,), (2_500_000,), (0,)], "n bigint")
    assert [r.l for r in df.select(millions_label("n").alias("l")).collect()] == [
        "0M (999999)", "2M (2500000)", "0M (0)",
    ]


def test_code_point_length(spark):
    df = spark.createDataFrame([("☺️",), ("é",), ("",), (None,), (" a\t",)], "s string")
    assert [r.n for r in df.select(code_point_length("s").alias("n")).collect()] == [2, 2, 0, None, 3]


def test_dot_norm_and_nan(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0], [3.0, 4.0]), ([float("nan"), 1.0], [1.0, 1.0])], "a array<float>, b array<float>"
    )
    rows = df.select(dot_product("a", "b").alias("d"), l2_norm("b").alias("n"), has_nan("a").alias("x")).collect()
    assert rows[0].d == 11.0 and math.isclose(rows[0].n, 5.0) and rows[0].x is False
    assert math.isnan(rows[1].d) and rows[1].x is True
