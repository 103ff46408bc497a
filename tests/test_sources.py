"""Parquet scans, write-once and per-partition sinks, and .npy embedding files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from captionprep.sources.parquet import scan_parquet, scan_selected_files, scan_skip_corrupt
from captionprep.sources.sinks import write_once, write_partitions


def test_skip_corrupt_tolerant_and_strict(spark, tmp_path):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "SAMPLE_ID bigint, TEXT string")
    folder = str(tmp_path / "files")
    good.coalesce(1).write.parquet(folder)
    # Made-up junk file for the test; its name sorts before the real data file.
    with open(os.path.join(folder, "0-junk.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")
    assert sorted(r.SAMPLE_ID for r in scan_skip_corrupt(spark, folder).collect()) == [1, 2]
    with pytest.raises(Exception):
        scan_skip_corrupt(spark, folder, strict=True).collect()


def test_selected_files_keep_file_and_position(spark, tmp_path):
    folder = str(tmp_path / "named")
    for name, n in [("a.parquet", 3), ("b.parquet", 2)]:
        spark.range(n).selectExpr("id * 10 AS SAMPLE_ID").coalesce(1).write.parquet(str(tmp_path / name))
        part = [f for f in os.listdir(tmp_path / name) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.replace(tmp_path / name / part, os.path.join(folder, name))
    open(os.path.join(folder, "_SUCCESS"), "wb").close()
    rows = scan_selected_files(spark, folder, ["a.parquet"]).collect()
    assert [(r.SAMPLE_ID, r.source_file, r.row_index) for r in rows] == [
        (0, "a.parquet", 0), (10, "a.parquet", 1), (20, "a.parquet", 2)
    ]
    assert scan_selected_files(spark, folder).count() == 5
    with pytest.raises(ValueError):
        scan_selected_files(spark, folder, [".a.parquet.crc"])


def test_given_schema_adds_and_leaves_out_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "x", "UNLIKELY")], "SAMPLE_ID bigint, TEXT string, NSFW string").write.parquet(path)
    df = scan_parquet(spark, [path], schema="SAMPLE_ID bigint, TEXT string, LANGUAGE string")
    assert df.columns == ["SAMPLE_ID", "TEXT", "LANGUAGE"]
    assert [tuple(r) for r in df.collect()] == [(1, "x", None)]


def test_write_once_refuses_existing_folder(spark, tmp_path):
    path = str(tmp_path / "once")
    df = spark.createDataFrame([(1, 2.0), (None, 3.0), (None, 3.0)], "hash bigint, prediction double")
    write_once(df, path)
    with pytest.raises(Exception):
        write_once(df.limit(1), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_write_partitions_replaces_only_present_partitions(spark, tmp_path):
    path = str(tmp_path / "parts")
    a = spark.createDataFrame([("f", 0, "a0"), ("f", 1, "a1"), ("g", 0, "ag")], "source_file string, shard_id int, v string")
    write_partitions(a, path, ["source_file", "shard_id"])
    b = spark.createDataFrame([("f", 1, "b1"), ("f", 2, "b2")], "source_file string, shard_id int, v string")
    write_partitions(b, path, ["source_file", "shard_id"])
    got = sorted((r.source_file, r.shard_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("f", 0, "a0"), ("f", 1, "b1"), ("f", 2, "b2"), ("g", 0, "ag")]
