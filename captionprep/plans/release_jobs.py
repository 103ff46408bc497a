"""Jobs that prepare the corpus for release and for the translation model.

Each writes its results to new folders under ``output`` (without one, under the session's
shared work folder) and returns what it wrote, read back.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import fresh_dir, path_join
from captionprep.functions.text import code_point_length
from captionprep.operators.changes import version_changes
from captionprep.operators.corpus import union_all
from captionprep.operators.languages import split_supported
from captionprep.operators.lookup import look_up
from captionprep.operators.positions import with_positions
from captionprep.operators.sharding import file_order
from captionprep.plans.corpus_jobs import ADDITIONAL, KEY, MAIN, SCORES
from captionprep.plans.delivery_jobs import CORPUS_COLUMNS
from captionprep.plans.similarity_jobs import VECTORS, similarities
from captionprep.plans.translation_jobs import BATCH_WITH_LANGUAGE, lexicon_backend, lexicon_sql, translate_keep_unsupported
from captionprep.sources.parquet import read_table
from captionprep.sources.sinks import write_once, write_partitions
from captionprep.translation.backends import TranslationBackend
from captionprep.translation.learning import learn_lexicon

DOWNLOAD_SHARDS = 128


def _write(spark: SparkSession, rows: DataFrame, output: str, name: str) -> DataFrame:
    write_once(rows, path_join(output, name))
    return spark.read.parquet(path_join(output, name))


def remove_unsafe_images_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Take every image that any row tags NSFW out of both corpora and the score table.

    All rows of such an image go, whatever their own tag; a row without a URL goes by its own.
    A score goes if its hash is left in no row.  Writes both corpora, ``aesthetic_scores/`` and
    ``removed_urls/``; returns the rows that are left, with their ``corpus``.
    """
    output = output or fresh_dir(spark, "safe")
    tables = {name: read_table(spark, tables_dir, name) for name in (MAIN, ADDITIONAL)}
    tagged = F.coalesce(F.col("NSFW") == "NSFW", F.lit(False))
    images = union_all(*[t.select("URL", tagged.alias("unsafe")) for t in tables.values()]).where("URL IS NOT NULL")
    unsafe = images.groupBy("URL").agg(F.bool_or("unsafe").alias("unsafe"), F.count(F.lit(1)).alias("n")).where("unsafe")
    unsafe = _write(spark, unsafe, output, "removed_urls")
    hashes, left = [], []
    for name, table in tables.items():
        gone = F.coalesce("unsafe", F.col("URL").isNull() & tagged)
        marked = look_up(table, unsafe, ["URL"], "n").withColumn("unsafe", gone)
        hashes.append(marked.select("hash", "unsafe"))
        left.append(_write(spark, marked.where("NOT unsafe").drop("unsafe"), output, name))
    lost = union_all(*hashes).groupBy("hash").agg(F.bool_and("unsafe").alias("lost")).where("lost AND hash IS NOT NULL")
    scores = read_table(spark, tables_dir, SCORES)
    write_once(scores.join(lost, "hash", "left_anti").select(*scores.columns), path_join(output, SCORES))
    left = [rows.withColumn("corpus", F.lit(label)) for rows, label in zip(left, ("main", "additional"))]
    return union_all(*left).select("corpus", *CORPUS_COLUMNS)


def image_download_plan_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, shards: int = DOWNLOAD_SHARDS
) -> DataFrame:
    """Every captioned image once, with its best caption, in shards that load each host evenly.

    The best caption has the highest similarity; then the smallest SAMPLE_ID and text count.  In
    the order of hosts every image goes to the next shard in turn, so each host's images, and
    all images, are spread over the shards to within one.  Writes a partition for each shard.
    """
    output = output or fresh_dir(spark, "downloads")
    columns = ["URL", "SAMPLE_ID", "ENG_TEXT", "similarity"]
    rows = union_all(*[read_table(spark, tables_dir, name).select(*columns) for name in (MAIN, ADDITIONAL)])
    unrated = F.col("similarity").isNull() | F.isnan("similarity")
    best = F.min(F.struct(
        unrated.alias("unrated"), F.when(~unrated, -F.col("similarity")).alias("order"), *columns[1:]))
    images = rows.where("URL <> '' AND ENG_TEXT <> ''").groupBy("URL").agg(best.alias("best"))
    host = F.translate(F.regexp_extract("URL", "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    images = images.select("URL", host.alias("host"), *[F.col(f"best.{c}").alias(c) for c in columns[1:]])
    planned = with_positions(images, ["host", "URL"]).withColumn(
        "shard", (F.col("position") % shards).cast("int")).drop("position")
    write_partitions(planned.repartition(shards, "shard"), output, ["shard"], cluster=False)
    return spark.read.schema(planned.schema).parquet(output).select(*planned.columns)


def corpus_changes(spark: SparkSession, old: DataFrame, new: DataFrame, output: str | None = None) -> DataFrame:
    """Write what changed between two versions of the corpus, for holders of the old one to apply."""
    return _write(spark, version_changes(old, new, KEY), output or fresh_dir(spark, "changes"), "changes")


def choose_better_caption_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, backend: TranslationBackend | None = None
) -> DataFrame:
    """For every image with embeddings the caption that fits it better, the original or its translation.

    Part ``p`` of the embedding matrices belongs to file ``p`` of the captions in the order of their
    names.  Writes ``captions/`` and ``report/``, the number of rows per LANGUAGE and of those whose
    translation fits better.
    """
    output = output or fresh_dir(spark, "better-captions")
    captions = read_table(spark, tables_dir, "multi_captions").select(
        "SAMPLE_ID", "source_file", "row_index", "URL", "LANGUAGE", "TEXT")
    found = similarities(read_table(spark, tables_dir, VECTORS))
    value = F.when(~F.isnan("similarity"), F.col("similarity"))
    fits = found.groupBy("part", "row_index").agg(*[
        F.max(F.when(F.col("variant") == variant, value)).alias(f"similarity_{variant}")
        for variant in ("original", "translated")])
    files = F.broadcast(file_order(captions).withColumnRenamed("position", "part"))  # one row per file
    rated = captions.join(files, "source_file").join(fits, ["part", "row_index"]).drop("part", "row_index", "source_file")
    rated = translate_keep_unsupported(
        rated, read_table(spark, tables_dir, "model_languages"), backend or lexicon_backend(spark, tables_dir))
    better = F.coalesce(
        (F.col("ENG_TEXT") != "") & F.col("similarity_translated").isNotNull()
        & (F.col("similarity_original").isNull() | (F.col("similarity_original") < F.col("similarity_translated"))),
        F.lit(False))
    chosen = rated.withColumn("use_translation", better).select(
        "SAMPLE_ID", "URL", "LANGUAGE", "similarity_original", "similarity_translated", "use_translation",
        F.when(F.col("use_translation"), F.col("ENG_TEXT")).otherwise(F.col("TEXT")).alias("caption"))
    chosen = _write(spark, chosen, output, "captions")
    report = chosen.groupBy("LANGUAGE").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("use_translation").alias("n_translated"))
    write_once(report, path_join(output, "report"))
    return chosen


def learn_lexicon_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Learn from the main corpus how each word is rendered in English, and write the word table."""
    return _write(spark, learn_lexicon(read_table(spark, tables_dir, MAIN)), output or fresh_dir(spark, "learned"), "lexicon")


def arrange_model_batches_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, batch_size: int = BATCH_WITH_LANGUAGE
) -> DataFrame:
    """Captions in the model's single-language batches, by length, so that little is padded.

    The rows of a language are numbered across all tasks, so a language that holds most captions
    is no longer task.  Each batch is written whole, its rows next to each other.
    """
    kept, _ = split_supported(
        read_table(spark, tables_dir, "multi_captions").where("TEXT IS NOT NULL"), read_table(spark, tables_dir, "model_languages"))
    order = ["LANGUAGE", "n_chars", "SAMPLE_ID"]
    placed = with_positions(kept.select("LANGUAGE", "SAMPLE_ID", code_point_length("TEXT").alias("n_chars"), "TEXT"), order)
    first = F.broadcast(placed.groupBy("LANGUAGE").agg(F.min("position").alias("first")))  # one row per language
    batch = F.floor((F.col("position") - F.col("first")) / batch_size)
    batches = placed.join(first, "LANGUAGE").select("LANGUAGE", batch.alias("batch"), "SAMPLE_ID", "n_chars", "TEXT")
    ranges = batches.repartitionByRange("LANGUAGE", "batch").sortWithinPartitions("LANGUAGE", "batch", "n_chars", "SAMPLE_ID")
    return _write(spark, ranges, output or fresh_dir(spark, "batches"), "batches")


# --- SQL statements of the same results ------------------------------------------------------

_BOTH = f"""SELECT 'main' AS corpus, {', '.join(CORPUS_COLUMNS)} FROM translated_main
  UNION ALL SELECT 'additional', {', '.join('NULL' if c == 'LANGUAGE' else c for c in CORPUS_COLUMNS)} FROM translated_additional"""

REMOVE_UNSAFE_IMAGES_JOB_SQL = f"""
WITH b AS ({_BOTH})
SELECT * FROM b WHERE NOT coalesce(URL IN (SELECT URL FROM b WHERE NSFW = 'NSFW' AND URL IS NOT NULL), NSFW = 'NSFW', false)
"""

LEARN_LEXICON_JOB_SQL = """
WITH t AS (SELECT row_number() OVER () AS r, * FROM (
  SELECT DISTINCT LANGUAGE, TEXT, ENG_TEXT FROM translated_main
  WHERE LANGUAGE IS NOT NULL AND TEXT IS NOT NULL AND ENG_TEXT IS NOT NULL)),
w AS (SELECT r, LANGUAGE, word, count(*) AS nw FROM (SELECT r, LANGUAGE, unnest(string_split(TEXT, ' ')) AS word FROM t)
      WHERE word <> '' GROUP BY ALL),
e AS (SELECT r, english, count(*) AS ne FROM (SELECT r, unnest(string_split(ENG_TEXT, ' ')) AS english FROM t)
      WHERE english <> '' GROUP BY ALL),
p0 AS MATERIALIZED (SELECT DISTINCT LANGUAGE, word, english, 1.0::DOUBLE AS p FROM w JOIN e USING (r)),
""" + ",\n".join(f"""
s{i} AS (SELECT LANGUAGE, word, english, ne * nw * p / sum(nw * p) OVER (PARTITION BY r, english) AS x
         FROM w JOIN e USING (r) JOIN p{i - 1} USING (LANGUAGE, word, english)),
g{i} AS (SELECT LANGUAGE, word, english, sum(x) AS x FROM s{i} GROUP BY ALL),
p{i} AS MATERIALIZED (SELECT LANGUAGE, word, english, x / sum(x) OVER (PARTITION BY LANGUAGE, word) AS p FROM g{i})"""
                 for i in range(1, 6)) + """
SELECT LANGUAGE, word, english, p AS probability, n_rows
FROM p5 JOIN (SELECT LANGUAGE, word, count(*) AS n_rows FROM w GROUP BY ALL) USING (LANGUAGE, word) WHERE p > 0.55
"""

ARRANGE_MODEL_BATCHES_JOB_SQL = """
SELECT LANGUAGE, (row_number() OVER (PARTITION BY LANGUAGE ORDER BY length(TEXT), SAMPLE_ID) - 1) // 10 AS batch,
       SAMPLE_ID, CAST(length(TEXT) AS INTEGER) AS n_chars, TEXT
FROM multi_captions c WHERE TEXT IS NOT NULL AND EXISTS (SELECT 1 FROM model_languages m WHERE m.lang_code = c.LANGUAGE)
"""

CHOOSE_BETTER_CAPTION_JOB_SQL = f"""
WITH f AS (SELECT source_file, row_number() OVER (ORDER BY source_file) - 1 AS part
           FROM (SELECT DISTINCT source_file FROM multi_captions)),
s AS (SELECT i.variant, i.part, i.row_index, list_dot_product(i.embedding::DOUBLE[], t.embedding::DOUBLE[]) AS x
      FROM clip_vectors i JOIN clip_vectors t USING (variant, part, row_index)
      WHERE i.modality = 'image' AND t.modality = 'text'),
v AS (SELECT part, row_index, max(CASE WHEN variant = 'original' AND NOT isnan(x) THEN x END) AS a,
             max(CASE WHEN variant = 'translated' AND NOT isnan(x) THEN x END) AS b FROM s GROUP BY ALL),
l AS ({lexicon_sql("SELECT SAMPLE_ID, TEXT, LANGUAGE FROM multi_captions", True, None)}),
j AS (SELECT c.*, a, b, CASE WHEN EXISTS (SELECT 1 FROM model_languages m WHERE m.lang_code = c.LANGUAGE)
                        THEN l.ENG_TEXT END AS eng
      FROM multi_captions c JOIN f USING (source_file) JOIN v USING (part, row_index) LEFT JOIN l ON l.SAMPLE_ID = c.SAMPLE_ID),
u AS (SELECT *, coalesce(eng <> '' AND b IS NOT NULL AND (a IS NULL OR a < b), false) AS better FROM j)
SELECT SAMPLE_ID, URL, LANGUAGE, a AS similarity_original, b AS similarity_translated, better AS use_translation,
       CASE WHEN better THEN eng ELSE TEXT END AS caption FROM u
"""
