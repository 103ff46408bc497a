"""Translation memory, repairs, store audits, hot lookups and restarts of the release."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from captionprep.operators.lookup import look_up

CAPTION = "SAMPLE_ID long, LANGUAGE string, TEXT string"


def test_hot_keys_are_spread_and_no_row_is_lost(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).when(
        F.col("id") % 2 == 0, F.col("id")).alias("k"), F.lit("own").alias("_note"))
    table = rows.where("k < 1000").groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    out = look_up(rows, table, ["k"], "n", rows_per_salt=100)
    expected = rows.join(table.drop("n"), "k", "left").select(*out.columns)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, expected.collect()))
    assert out.columns == ["id", "k", "_note", "top"]
