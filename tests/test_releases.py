"""Version changes, download plans, positions and what the release jobs write beside their result."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from captionprep.operators.changes import apply_changes, version_changes
from captionprep.operators.positions import with_positions
from captionprep.plans import release_jobs
from captionprep.sources.parquet import read_table

VERSION = "URL string, TEXT string, n int, x double"


def rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_changes_lead_from_one_version_to_the_other(spark):
    old = spark.createDataFrame(
        [("a", "1", 1, 0.5), ("a", None, 2, None), (None, None, 3, float("nan")), ("b", "É", 4, 1.0), ("c", "", None, None)], VERSION)
    new = spark.createDataFrame(
        [("a", "1", 1, 0.5), ("a", None, 2, 2.0), (None, None, 3, float("nan")), ("b", "É", 4, 1.0), ("c", "", None, None)], VERSION)
    keys = ["URL", "TEXT"]
    changes = version_changes(old, new, keys)
    assert {(r.change, r.URL, r.TEXT) for r in changes.collect()} == {
        ("changed", "a", None), ("added", "b", "É"), ("removed", "b", "É")}
    assert rows(apply_changes(old, changes, keys)) == rows(new)
    assert version_changes(old, old, keys).count() == 0
    back = {"added": "removed", "removed": "added", "changed": "changed"}
    assert Counter(r.change for r in version_changes(new, old, keys).collect()) == Counter(back[r.change] for r in changes.collect())
    assert version_changes(old.limit(0), new, keys).where("change = 'added'").count() == 5
    with pytest.raises(Exception, match="twice"):
        version_changes(old, new.union(new.limit(1)), keys).collect()


def test_positions_follow_the_order_across_tasks(spark):
    df = spark.range(1000).select((F.col("id") % 3 == 0).alias("hot"), (F.col("id") * 7919 % 1000).alias("id")).repartition(5)
    found = with_positions(df, ["hot", "id"]).collect()
    assert [(r.hot, r.id) for r in sorted(found, key=lambda r: r.position)] == sorted((r.hot, r.id) for r in found)
    assert sorted(r.position for r in found) == list(range(1000))


def test_downloads_load_every_host_evenly(spark, sf001, tmp_path):
    plan = release_jobs.image_download_plan_job(spark, sf001, str(tmp_path / "plan")).collect()
    both = [r for name in ("translated_main", "translated_additional")
            for r in read_table(spark, sf001, name).where("URL <> '' AND ENG_TEXT <> ''").collect()]
    best = {}
    for r in both:
        rated = r.similarity is not None and r.similarity == r.similarity
        key = (not rated, -r.similarity if rated else 0.0, r.SAMPLE_ID, r.ENG_TEXT)
        best[r.URL] = min(best.get(r.URL, key), key)
    assert {r.URL: (r.SAMPLE_ID, r.ENG_TEXT) for r in plan} == {url: key[2:] for url, key in best.items()}
    assert len(plan) == len(best) and {r.shard for r in plan} == set(range(128))
    hosts = defaultdict(Counter)
    for r in plan:
        hosts[r.host][r.shard] += 1
        hosts[None][r.shard] += 1
    for counts in hosts.values():
        sizes = [counts[shard] for shard in range(128)]
        assert max(sizes) - min(sizes) <= 1
    assert len(list((tmp_path / "plan").glob("shard=*"))) == 128


def test_unsafe_images_leave_no_trace(spark, sf0001, tmp_path):
    out = str(tmp_path / "safe")
    left = release_jobs.remove_unsafe_images_job(spark, sf0001, out)
    scores, kept = read_table(spark, sf0001, "aesthetic_scores"), spark.read.parquet(f"{out}/aesthetic_scores")
    before = {r.hash for n in ("translated_main", "translated_additional") for r in read_table(spark, sf0001, n).collect()}
    lost = before - {r.hash for r in left.collect()} - {None}
    assert lost and rows(kept) == rows(scores.where(F.col("hash").isNull() | ~F.col("hash").isin(list(lost))))
    assert spark.read.parquet(f"{out}/removed_urls").count() > 0
    # The cleaned tables as the next run's input: nothing is left to remove.
    for name in ("translated_main", "translated_additional", "aesthetic_scores"):
        spark.read.parquet(f"{out}/{name}").write.parquet(f"{tmp_path}/again/{name}.parquet")
    assert rows(release_jobs.remove_unsafe_images_job(spark, str(tmp_path / "again"))) == rows(left)


def test_a_batch_is_written_whole(spark, sf001, tmp_path):
    release_jobs.arrange_model_batches_job(spark, sf001, str(tmp_path / "out"))
    files = [spark.read.parquet(str(p)).coalesce(1).collect() for p in (tmp_path / "out" / "batches").glob("*.parquet")]
    batches = [(r.LANGUAGE, r.batch) for rows in files for r in rows]
    changes = sum(a != b for a, b in zip(batches, batches[1:])) + 1
    assert changes == len(set(batches))
