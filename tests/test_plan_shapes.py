"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import os
import re

from captionprep.operators.corpus import dedup_by_key, survivor_order
from captionprep.operators.sharding import assign_shards
from captionprep.plans import corpus_jobs, report_jobs, similarity_jobs, translation_jobs
from captionprep.sources.parquet import read_table
from tests.conftest import tables_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables():
    return os.path.join(tables_root(), "sf0.001")


def test_profile_scans_the_corpus_once(spark):
    plan = plan_of(corpus_jobs.profile_corpus_job(spark, tables()))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<HEIGHT:int,WIDTH:int,ENG_TEXT:string>" in plan


def test_translation_evaluates_the_udf_once(spark):
    df = translation_jobs.translate_rows_lexicon(spark, tables())
    assert plan_of(df).count("ArrowEvalPython") == 1
    df = translation_jobs.translate_nolang_lexicon(spark, tables())
    assert plan_of(df).count("ArrowEvalPython") == 1


def test_shards_join_file_counts_by_broadcast(spark):
    captions = read_table(spark, tables(), "multi_captions")
    plan = plan_of(assign_shards(captions, n_shards=360))
    joined, counts = plan.split("BroadcastExchange")
    assert "BroadcastHashJoin" in joined and "Exchange" not in joined  # the captions stay where they are
    assert "partial_count" in counts


def test_dedup_combines_before_the_shuffle(spark):
    main = read_table(spark, tables(), "translated_main")
    plan = plan_of(dedup_by_key(main, ["URL", "TEXT"], survivor_order(main)))
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(URL")


def test_no_row_data_through_a_single_partition(spark):
    queries = [
        corpus_jobs.dedup_url_text,
        corpus_jobs.seeded_shuffle,
        report_jobs.duplicate_key_report,
        report_jobs.host_share_report,
        translation_jobs.assign_shards_by_count,
        translation_jobs.pending_shards,
        report_jobs.exact_deciles,
        report_jobs.score_deciles,
        report_jobs.score_thresholds_by_language,
        report_jobs.language_script_mismatch,
        similarity_jobs.similarity_report_job,
    ]
    for q in queries:
        plan = plan_of(q(spark, tables()))
        for line in plan.splitlines():
            if "Exchange SinglePartition" in line:
                # Only aggregate outputs may be gathered: global totals, or the
                # fixed-size bucket counts of the seeded order.
                following = plan[plan.index(line):].splitlines()[1]
                assert "HashAggregate" in following, (q.__name__, line)


def test_translation_deals_rows_out_by_position(spark):
    captions = read_table(spark, tables(), "multi_captions")
    languages = read_table(spark, tables(), "model_languages")
    backend = translation_jobs.lexicon_backend(spark, tables())
    plan = plan_of(translation_jobs.translate_by_language(captions, languages, backend))
    # A shard grows with its file, so rows must not be grouped by shard before the model; and
    # ranges would need a sampling pass over the input.
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1
    assert "rangepartitioning" not in plan and not re.search(r"Exchange hashpartitioning\(source_file", plan)


def test_score_join_scans_once_and_shuffles_on_key_and_salt(spark):
    from captionprep.operators.corpus import attach_scores, project_columns

    corpus = read_table(spark, tables(), "translated_main")
    scores = project_columns(read_table(spark, tables(), "aesthetic_scores"), ["hash", "prediction"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kw in [{}, {"hot_key_rows": 2, "sample_fraction": 1.0, "rows_per_salt": 1}]:
            plan = plan_of(attach_scores(corpus, scores, **kw))
            assert plan.count("FileScan parquet") == 2, kw
            # NULL and hot keys are spread by the salt, so it must stay a join key.
            assert len(re.findall(r"Exchange hashpartitioning\(hash#\d+L, _salt#\d+", plan)) == 2, kw
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
