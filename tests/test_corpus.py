"""Corpus operators on small hand-made tables with NULLs and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from captionprep.operators.corpus import (
    append_new_rows,
    attach_scores,
    check_mergeable,
    dedup_by_key,
    partition_sizes,
    rebalance,
    shuffle_rows,
    shuffled_positions,
    survivor_order,
    swap_columns,
    union_all,
)

CORPUS = "SAMPLE_ID bigint, URL string, TEXT string, WIDTH int, HEIGHT int, hash bigint"


def test_swap_keeps_names_positions_and_other_columns(spark):
    df = spark.createDataFrame([(1, 10, 20, 7, 8), (2, None, 5, 1, 2)], "id int, WIDTH int, HEIGHT int, h int, w int")
    out = swap_columns(df)
    assert out.columns == df.columns
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, 20, 10, 7, 8), (2, 5, None, 1, 2)]
    assert sorted(map(tuple, swap_columns(out).collect())) == sorted(map(tuple, df.collect()))


def test_union_by_name_and_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "SAMPLE_ID bigint, TEXT string")
    b = spark.createDataFrame([("y", 2)], "TEXT string, SAMPLE_ID bigint")
    assert sorted(map(tuple, union_all(a, b).collect())) == [(1, "x"), (2, "y")]
    c = spark.createDataFrame([("z", 3, "fr")], "TEXT string, SAMPLE_ID bigint, LANGUAGE string")
    out = union_all(c, a)
    assert out.columns == ["TEXT", "SAMPLE_ID", "LANGUAGE"]
    assert ("x", 1, None) in map(tuple, out.collect())


def test_check_mergeable_rejects_type_clash(spark):
    a = spark.createDataFrame([(1,)], "WIDTH int")
    b = spark.createDataFrame([("1",)], "WIDTH string")
    with pytest.raises(TypeError):
        check_mergeable(a, b)


def test_dedup_null_keys_collapse_and_survivor_rule(spark):
    rows = [
        (5, None, "same", 1, 1, 1),
        (3, None, "same", 2, 2, 2),
        (3, None, "same", None, 9, 3),
        (1, "u", "t", 1, 1, None),
        (2, "u", "T", 1, 1, None),
        (4, "u ", "t", 1, 1, None),
    ]
    df = spark.createDataFrame(rows, CORPUS)
    out = dedup_by_key(df, ["URL", "TEXT"], survivor_order(df))
    got = sorted(map(tuple, out.collect()), key=repr)
    assert len(got) == 4
    assert (3, None, "same", None, 9, 3) in got
    again = dedup_by_key(out, ["URL", "TEXT"], survivor_order(out))
    assert sorted(map(tuple, again.collect()), key=repr) == got
    assert dedup_by_key(df, ["URL", "TEXT"]).count() == 4


def test_attach_scores_multiplies_and_keeps_unmatched(spark):
    corpus = spark.createDataFrame(
        [(1, "a", "x", 1, 1, 10), (2, "b", "y", 1, 1, 20), (3, "c", "z", 1, 1, None)], CORPUS
    )
    scores = spark.createDataFrame([(10, 5.0), (10, 6.0), (None, 1.0), (99, 2.0)], "hash bigint, prediction double")
    out = attach_scores(corpus, scores)
    assert out.columns[0] == "hash" and out.columns[-1] == "prediction"
    got = sorted((r.SAMPLE_ID, r.prediction) for r in out.collect())
    assert got == [(1, 5.0), (1, 6.0), (2, None), (3, None)]


def test_shuffle_order_does_not_depend_on_partitioning(spark):
    df = spark.range(200).withColumnRenamed("id", "SAMPLE_ID")
    one = shuffled_positions(df.coalesce(1), 42, ["SAMPLE_ID"]).orderBy("position").collect()
    seven = shuffled_positions(df.repartition(7), 42, ["SAMPLE_ID"]).orderBy("position").collect()
    assert [r.SAMPLE_ID for r in one] == [r.SAMPLE_ID for r in seven]
    assert sorted(r.position for r in one) == list(range(200))
    other = shuffled_positions(df, 7, ["SAMPLE_ID"]).orderBy("position").collect()
    assert [r.SAMPLE_ID for r in other] != [r.SAMPLE_ID for r in one]
    md5_order = [r.SAMPLE_ID for r in df.orderBy(F.md5(F.concat(F.lit("42:"), F.col("SAMPLE_ID").cast("string")))).collect()]
    assert [r.SAMPLE_ID for r in one] == md5_order


def test_shuffle_rows_gives_global_order_across_partitions(spark):
    df = spark.range(300).withColumnRenamed("id", "SAMPLE_ID")
    out = shuffle_rows(df.repartition(5), 42, ["SAMPLE_ID"], 4)
    keys = [r._shuffle_key for r in out.collect()]
    assert keys == sorted(keys) and len(keys) == 300


def test_shuffle_rows_order_does_not_depend_on_input_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "SAMPLE_ID")
    runs = []
    for parts in [1, 3, 11]:
        out = shuffle_rows(df.repartition(parts), 7, ["SAMPLE_ID"], 6)
        runs.append([r.SAMPLE_ID for r in out.collect()])
        assert out.rdd.getNumPartitions() == 6
    assert runs[0] == runs[1] == runs[2]
    assert sorted(runs[0]) == list(range(500)) and runs[0] != list(range(500))
    other = [r.SAMPLE_ID for r in shuffle_rows(df, 8, ["SAMPLE_ID"], 6).collect()]
    assert other != runs[0]


def test_rebalance_spreads_rows(spark):
    df = spark.range(1000).repartition(1)
    sizes = partition_sizes(rebalance(df, 16), 16).collect()
    assert len(sizes) == 16 and sum(r.n_rows for r in sizes) == 1000
    assert min(r.n_rows for r in sizes) > 0 and max(r.n_rows for r in sizes) <= 2 * 1000 / 16


def test_append_new_rows_never_replaces(spark):
    existing = spark.createDataFrame([(1, "u", "t", 1, 1, 1), (2, None, "n", 1, 1, 2)], CORPUS)
    batch = spark.createDataFrame(
        [(9, "u", "t", 5, 5, 9), (8, None, "n", 5, 5, 8), (7, "v", "t", 5, 5, 7), (6, "v", "t", 5, 5, 6)],
        "SAMPLE_ID bigint, URL string, TEXT string, HEIGHT int, WIDTH int, hash bigint",
    )
    out = append_new_rows(existing, batch, ["URL", "TEXT"], ["SAMPLE_ID"])
    got = sorted(r.SAMPLE_ID for r in out.collect())
    assert got == [1, 2, 6]


def test_attach_scores_salted_hot_keys_give_the_same_result(spark):
    corpus = spark.createDataFrame(
        [(i, "u", str(i), 1, 1, 7 if i % 3 else i) for i in range(60)]
        + [(99, "v", "w", 1, 1, None), (98, "v", "w", 1, 1, None), (1, "u", "1", 1, 1, 7)],
        CORPUS,
    )
    scores = spark.createDataFrame(
        [(7, 1.5), (7, 2.5), (3, 9.0), (None, 0.0), (1000, 4.0)], "hash bigint, prediction double"
    )
    salted = attach_scores(corpus, scores, hot_key_rows=5, rows_per_salt=4, sample_fraction=1.0)
    plain = attach_scores(corpus, scores, hot_key_rows=None)
    got = sorted(map(tuple, salted.collect()), key=repr)
    assert got == sorted(map(tuple, plain.collect()), key=repr)
    # 41 rows of hash 7 (one repeated) meet two scores each; the rest appear once.
    assert len(got) == 41 * 2 + 20 + 2
    # Brute force: every corpus row with every score of its non-NULL hash, or once with NULL.
    rows = corpus.collect()
    score_rows = scores.collect()
    want = []
    for r in rows:
        hits = [s.prediction for s in score_rows if r.hash is not None and s.hash == r.hash]
        for p in hits or [None]:
            want.append((r.hash, r.SAMPLE_ID, r.URL, r.TEXT, r.WIDTH, r.HEIGHT, p))
    assert got == sorted(want, key=repr)


def test_attach_scores_sampled_hot_keys(spark):
    corpus = spark.range(3000).select(
        F.col("id").alias("SAMPLE_ID"), F.lit("u").alias("URL"), F.col("id").cast("string").alias("TEXT"),
        F.lit(1).alias("HEIGHT"), F.lit(1).alias("WIDTH"),
        F.when(F.col("id") % 2 == 0, F.lit(5)).otherwise(F.col("id")).cast("bigint").alias("hash"),
    )
    scores = spark.createDataFrame([(5, 1.0), (5, 2.0), (7, 3.0)], "hash bigint, prediction double")
    sampled = attach_scores(corpus, scores, hot_key_rows=500, rows_per_salt=100, sample_fraction=0.2)
    # Hash 5: the 1,500 even ids and id 5, two scores each; every other odd id once.
    assert sampled.count() == 1501 * 2 + 1499
    plain = attach_scores(corpus, scores, hot_key_rows=None)
    assert sorted(map(tuple, sampled.collect())) == sorted(map(tuple, plain.collect()))
    assert sampled.where(F.col("hash") == 7).first().prediction == 3.0
    many = attach_scores(corpus, scores, hot_key_rows=500, rows_per_salt=1, sample_fraction=1.0)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, plain.collect()))
