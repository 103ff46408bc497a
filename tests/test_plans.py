"""Each job and report matches the SQL statement of its result, on small and odd tables."""

from __future__ import annotations

import os

import pytest

from captionprep.plans import corpus_jobs, translation_jobs
from tests.conftest import tables_root
from tests.oracle import assert_same


def test_merge_job_writes_deduplicated_seeded_order(spark, tmp_path):
    tables = os.path.join(tables_root(), "sf0.001")
    out = str(tmp_path / "merged")
    first = corpus_jobs.merge_corpus_job(spark, tables, output=out)
    keys = first.select("URL", "TEXT").distinct().count()
    assert first.count() == keys
    assert_same(first, tables, corpus_jobs.CORPUS_BUILD_CHAIN_SQL.split("SELECT m.hash")[0]
                + f"SELECT {corpus_jobs._ALL_MAIN} FROM merged")
    with pytest.raises(Exception):
        corpus_jobs.merge_corpus_job(spark, tables, output=out)


def test_resumable_second_run_writes_nothing(spark, tmp_path):
    tables = os.path.join(tables_root(), "sf0.001")
    job = translation_jobs.resumable_job(spark, tables, str(tmp_path / "r"), target_rows=20)
    pending = job.pending().count()
    rounds = job.run(max_shards_per_round=3)
    assert rounds == -(-pending // 3)
    assert job.run() == 0
    got = job.committed_rows(translation_jobs.RESUMABLE_COLUMNS)
    assert got.count() == got.select("source_file", "row_index").distinct().count()
    manifest = job.manifest().collect()
    assert sorted(r["round"] for r in manifest) == sorted(
        [1 + i // 3 for i in range(pending)]
    )


def test_restart_after_stop_with_a_half_written_shard(spark, tmp_path):
    from pyspark.sql import functions as F

    from captionprep.operators.sharding import assign_shards
    from captionprep.sources.objects import write_objects

    tables = os.path.join(tables_root(), "sf0.001")
    out = str(tmp_path / "restart")
    first = translation_jobs.resumable_job(spark, tables, out, target_rows=25)
    before = {(r.source_file, r.shard_id) for r in first.pending().collect()}
    first.run(max_shards_per_round=2, max_rounds=1)
    nxt = first.pending().orderBy("source_file", "shard_id").first()
    rows = assign_shards(first.captions, target_rows=25).where(
        (F.col("source_file") == nxt.source_file) & (F.col("shard_id") == nxt.shard_id)
    ).limit(3)
    # A stop while this shard was being written: a few rows, no manifest entry.
    partial = rows.drop("n_shards").withColumn("object_name", F.lit(nxt.object_name)).withColumn(
        "ENG_TEXT", F.lit("partial")
    )
    write_objects(partial.select(*first.schema.names), first.shards_dir)
    second = translation_jobs.resumable_job(spark, tables, out, target_rows=25)
    second.run()
    written = second.written_rows(translation_jobs.RESUMABLE_COLUMNS)
    assert written.where(F.col("ENG_TEXT") == "partial").count() == 0
    assert written.count() == written.select("source_file", "row_index").distinct().count()
    assert {(r.source_file, r.shard_id) for r in written.select("source_file", "shard_id").distinct().collect()} == before
    expected = sum(r.n_rows for r in second.manifest().collect())
    assert written.count() == expected
