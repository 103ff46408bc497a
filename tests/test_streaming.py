"""Streams over files that arrive in two waves, restarted from their checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from captionprep.streaming.jobs import (
    attach_scores_stream,
    dedup_stream,
    profile_stream,
    read_batch_output,
    read_profile,
)

SCHEMA = "SAMPLE_ID bigint, URL string, TEXT string, WIDTH int, HEIGHT int, ENG_TEXT string"


def _waves(spark, rows, folder, n_waves=2):
    df = spark.createDataFrame(rows, SCHEMA)
    for w in range(n_waves):
        yield lambda w=w: df.where(F.col("SAMPLE_ID") % n_waves == w).repartition(3).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dedup_stream_keeps_first_key_across_restart(spark, tmp_path):
    a, out, ckpt = (str(tmp_path / p) for p in ("a", "out", "ckpt"))
    rows = [(i, None if i % 5 == 0 else f"u{i % 7}", "t", 1, 1, None) for i in range(50)]
    schema = spark.createDataFrame(rows, SCHEMA).schema
    for arrive in _waves(spark, rows, a):
        arrive()
        _run(dedup_stream(spark, [(a, schema)], out, ckpt, max_files_per_trigger=2))
    got = spark.read.parquet(out).collect()
    assert len(got) == len({(u, t) for _, u, t, *_ in rows})


def test_profile_stream_counts_every_row_once(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    rows = [(i, "u", "t", 128 * (i % 3), 100, "x" * (i % 30)) for i in range(30)]
    schema = spark.createDataFrame(rows, SCHEMA).schema
    for arrive in _waves(spark, rows, src):
        arrive()
        _run(profile_stream(spark, src, schema, out, ckpt, max_files_per_trigger=1))
    got = {(r.field, r.lo): r.n for r in read_profile(spark, out).collect()}
    assert got[("rows", None)] == 30
    assert got[("HEIGHT", 0)] == 20 and got[("HEIGHT", 128)] == 20 and got[("HEIGHT", 256)] == 10
    assert got[("WIDTH", 0)] == 30 and got[("WIDTH", 1024)] == 0
    assert len(got) == 16


def test_score_stream_matches_the_batch_join_across_a_restart(spark, tmp_path):
    from captionprep.operators.corpus import attach_scores

    src, out, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    schema = "SAMPLE_ID bigint, URL string, TEXT string, WIDTH int, HEIGHT int, hash bigint"
    rows = [(i, "u", str(i), 1, 1, None if i % 9 == 0 else i % 4) for i in range(36)] + [(5, "u", "5", 1, 1, 1)]
    corpus = spark.createDataFrame(rows, schema)
    scores = spark.createDataFrame([(1, 0.5), (1, 0.7), (2, 3.0), (None, 9.0), (77, 1.0)], "hash bigint, prediction double")
    for w in range(2):
        corpus.where(F.col("SAMPLE_ID") % 2 == w).repartition(3).write.mode("append").parquet(src)
        _run(attach_scores_stream(spark, src, corpus.schema, scores, out, ckpt, max_files_per_trigger=1))
        if w == 0:
            # A crash after the last batch wrote its rows but before it was committed:
            # the restart runs that batch again over its existing output folder.
            commits = sorted((tmp_path / "ckpt" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
            last = commits[-1]
            last.unlink()
            (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    got = sorted(map(tuple, read_batch_output(spark, out).collect()), key=repr)
    assert got == sorted(map(tuple, attach_scores(corpus, scores, hot_key_rows=None).collect()), key=repr)
