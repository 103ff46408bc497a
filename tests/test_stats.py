"""Range counts and deciles against brute force on hand-made series."""

from __future__ import annotations

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from captionprep.operators.stats import (
    SIZE_RANGES,
    approx_deciles,
    count_rows_per_file,
    exact_deciles,
    range_counts,
)


def brute_deciles(values: list[float]) -> list[float]:
    """Element at position i * (n div 10) of the ascending series (NaN last)."""
    vals = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(vals)
    return [vals[i * (n // 10)] for i in range(1, 10)] if n else []


def deciles_of(spark, values, **kw):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [r.value for r in exact_deciles(df, "v", **kw).orderBy("percent").collect()]


def test_range_counts_closed_ranges_and_nulls(spark):
    df = spark.createDataFrame([(-1,), (0,), (128,), (128,), (1024,), (None,)], "WIDTH int")
    out = range_counts(df, {"WIDTH": "WIDTH"}, {"WIDTH": SIZE_RANGES}, include_rows=True)
    got = [(r.field, r.lo, r.hi, r.n) for r in out.collect()]
    assert got == [
        ("rows", None, None, 6),
        ("WIDTH", 0, 128, 3),
        ("WIDTH", 128, 256, 2),
        ("WIDTH", 256, 512, 0),
        ("WIDTH", 512, 1024, 1),
        ("WIDTH", 1024, None, 1),
    ]


def test_count_rows_per_file_adds_up(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "source_file string")
    got = {r.source_file: r.n_rows for r in count_rows_per_file(df).collect()}
    assert got == {"a": 2, "b": 1, None: 3}


def test_exact_deciles_position_rule(spark):
    assert deciles_of(spark, [float(x) for x in range(19)]) == [float(i) for i in range(1, 10)]
    assert deciles_of(spark, [float(x) for x in range(100)]) == [float(10 * i) for i in range(1, 10)]
    assert deciles_of(spark, [5.0, 3.0, 9.0, 4.0, 7.0]) == [3.0] * 9
    assert deciles_of(spark, []) == []


def test_exact_deciles_nan_sorts_last_and_nulls_drop(spark):
    values = [float(x) for x in range(30)] + [float("nan")] * 20
    got = deciles_of(spark, values + [None])
    want = brute_deciles(values)
    assert [("nan" if math.isnan(v) else v) for v in got] == [("nan" if math.isnan(v) else v) for v in want]


def test_exact_deciles_heavy_ties_and_groups(spark):
    rng = random.Random(3)
    rows = []
    for g, n in [("a", 5000), ("b", 37), ("c", 1)]:
        for _ in range(n):
            v = 0.5 if rng.random() < 0.34 else rng.gauss(0, 1)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.percent): r.value for r in exact_deciles(df, "v", groups=["g"], bucket_values=50).collect()}
    for g in ["a", "b", "c"]:
        want = brute_deciles([v for gg, v in rows if gg == g])
        assert [got[(g, p)] for p in range(10, 100, 10)] == want


def test_approx_deciles_rank_error_within_one_percent(spark):
    rng = random.Random(5)
    rows = [("a", rng.random()) for _ in range(3000)] + [("b", float(x)) for x in range(55)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = approx_deciles(df, "v", groups=["g"]).collect()
    for g in ["a", "b"]:
        series = sorted(v for gg, v in rows if gg == g)
        n = len(series)
        for r in [r for r in out if r.g == g]:
            t = (r.percent // 10) * (n // 10)
            positions = [i for i, v in enumerate(series) if v == r.value]
            assert positions, "reported value must be an element of the series"
            assert min(abs(p - t) for p in positions) <= math.ceil(0.01 * n)


def test_exact_deciles_of_weighted_rows_and_a_null_group(spark):
    rows = [(None, 1.0, 5), (None, 2.0, 14), (None, 3.0, 0), ("a", 7.0, 1), ("a", None, 4)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r.g, r.percent): r.value for r in exact_deciles(df, "v", ["g"], weight="w", bucket_values=1).collect()}
    want = {None: brute_deciles([1.0] * 5 + [2.0] * 14), "a": [7.0] * 9}
    assert got == {(g, 10 * i): v for g, values in want.items() for i, v in enumerate(values, 1)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(
        st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False), st.just(float("nan"))),
        max_size=300,
    ),
    bucket_values=st.sampled_from([10, 100, 10_000]),
)
def test_exact_deciles_match_brute_force(spark, values, bucket_values):
    got = deciles_of(spark, values, bucket_values=bucket_values)
    want = brute_deciles(values)
    assert [("nan" if math.isnan(v) else v) for v in got] == [("nan" if math.isnan(v) else v) for v in want]
