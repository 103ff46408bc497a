"""Row ranges, shard layouts and the pending-shard anti-join."""

from __future__ import annotations

from collections import Counter

from captionprep.operators.sharding import (
    assign_shards,
    done_shards,
    pending_shards,
    shard_layout,
    slice_rows,
    with_object_name,
)
from captionprep.sources.objects import list_objects, write_objects


def rows_of(spark, sizes: dict[str, int]):
    data = [(f"{f}-{i}", f, i) for f, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(data, "SAMPLE_ID string, source_file string, row_index bigint")


def test_ten_rows_three_shards_every_row_once(spark):
    out = assign_shards(rows_of(spark, {"f": 10}), n_shards=3).collect()
    assert Counter(r.shard_id for r in out) == {0: 4, 1: 3, 2: 3}
    assert sorted(r.row_index for r in out if r.shard_id == 1) == [4, 5, 6]
    assert len(out) == 10


def test_target_size_gives_at_least_one_shard(spark):
    out = assign_shards(rows_of(spark, {"small": 3, "big": 11}), target_rows=5).collect()
    sizes = Counter((r.source_file, r.shard_id) for r in out)
    assert sizes == {("small", 0): 3, ("big", 0): 6, ("big", 1): 5}


def test_slice_stops_at_file_end(spark):
    df = rows_of(spark, {"a": 10, "b": 10})
    assert sorted(r.row_index for r in slice_rows(df, "a", 7, 100).collect()) == [7, 8, 9]
    assert slice_rows(df, "a", 5, 5).count() == 0


def test_done_needs_an_exact_name(spark):
    captions = rows_of(spark, {"a.parquet": 3, "data.parquet": 3, "crc_notes.parquet": 3})
    layout = shard_layout(captions, target_rows=50_000)
    listing = spark.createDataFrame(
        [("data.parquet_0.parquet",), ("data.parquet_0.parquet",), ("_SUCCESS",), ("a.parquet_0.parquet.tmp",),
         ("old-a.parquet_0.parquet",), ("a.parquet_final.parquet",), ("a.parquet_5.parquet",)],
        "object_name string",
    )
    done = {(r.source_file, r.shard_id) for r in done_shards(layout, listing).collect()}
    assert done == {("data.parquet", 0)}
    pending = {(r.source_file, r.shard_id, r.n_rows) for r in pending_shards(layout, listing).collect()}
    assert pending == {("a.parquet", 0, 3), ("crc_notes.parquet", 0, 3)}


def test_only_exact_names_count_as_finished(spark):
    layout = spark.createDataFrame([("a.parquet", 30, 3)], "source_file string, n_rows long, n_shards int")
    names = ["a.parquet_00.parquet", "a.parquet_1.parquet\n", "a.parquet_2.parquet", "a.parquet_2.parquet"]
    listing = spark.createDataFrame([(n,) for n in names], "object_name string")
    assert sorted(r.shard_id for r in pending_shards(layout, listing).collect()) == [0, 1]


def test_layout_join_spreads_one_file_over_blocks(spark):
    plan = assign_shards(rows_of(spark, {"f": 3}), n_shards=1)._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "source_file" in join and "_block" in join


def test_objects_are_single_files_and_their_listing_leaves_nothing_pending(spark, tmp_path):
    captions = rows_of(spark, {"a.parquet": 7, "b.parquet": 2})
    layout = shard_layout(captions, target_rows=3)
    pending = pending_shards(layout, spark.createDataFrame([], "object_name string"))
    names = with_object_name(pending)
    rows = with_object_name(assign_shards(captions, layout=layout))
    folder = str(tmp_path / "objects")
    assert write_objects(rows, folder) == 9
    listing = list_objects(spark, folder)
    assert sorted(r.object_name for r in listing.collect()) == sorted(r.object_name for r in names.collect())
    assert all((tmp_path / "objects" / r.object_name).is_file() for r in listing.collect())
    assert pending_shards(layout, listing).isEmpty()
    assert spark.read.parquet(folder).count() == 9
