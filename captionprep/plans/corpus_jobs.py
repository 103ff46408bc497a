"""Corpus assembly: merge the translated corpora, deduplicate, shuffle, attach scores.

Each public function of ``(spark, tables_dir)`` reads the named tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame.  Jobs that write take
an ``output`` folder; without one they write to a new folder under the session's
shared work root (``spark.checkpoint.dir``) and return what they wrote, read back.
The ``*_SQL`` constants state the same results in SQL over tables registered
under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import fresh_dir, path_join
from captionprep.functions.text import code_point_length
from captionprep.operators.corpus import (
    SCHEMA_COMPARISON_SCHEMA,
    append_new_rows,
    attach_scores,
    check_mergeable,
    dedup_by_key,
    partition_sizes,
    project_columns,
    rebalance,
    schema_comparison,
    seeded_sort_key,
    shuffle_rows,
    shuffled_positions,
    survivor_order,
    swap_columns,
    union_all,
)
from captionprep.operators.languages import filter_language
from captionprep.operators.stats import (
    SIZE_RANGES,
    TEXT_RANGES,
    filter_range,
    range_counts,
    with_millions_label,
)
from captionprep.sources.parquet import read_table, scan_skip_corrupt
from captionprep.sources.sinks import write_once

MAIN = "translated_main"
ADDITIONAL = "translated_additional"
SCORES = "aesthetic_scores"
KEY = ["URL", "TEXT"]
OUTPUT_PARTITIONS = 128
SEED = 42


def _tolerant(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return scan_skip_corrupt(spark, path_join(tables_dir, f"{name}.parquet"))


# --- building blocks -------------------------------------------------------------


def merge_corpora(
    main: DataFrame,
    additional: DataFrame,
    seed: int = SEED,
    partitions: int = OUTPUT_PARTITIONS,
    fixed_survivor: bool = True,
) -> DataFrame:
    """Union by name, one row per (URL, TEXT), seeded random order in ``partitions``.

    With ``fixed_survivor`` the row kept for a key is the first by SAMPLE_ID,
    then every other column; the result is then fully repeatable, also when a
    lost task is recomputed.  Two shuffles: the dedup aggregate (with map-side
    combine, so a hot key shrinks before it moves) and the exchange of the
    seeded order (on unique keys, so it spreads evenly).
    """
    check_mergeable(main, additional)
    merged = union_all(main, additional, by_name=True)
    order = survivor_order(merged) if fixed_survivor else None
    deduped = dedup_by_key(merged, KEY, order)
    return shuffle_rows(deduped, seed, KEY, partitions).drop("_shuffle_key")


def profile(corpus: DataFrame, swap: bool = True, group_by=()) -> DataFrame:
    """Row count and range counts of WIDTH, HEIGHT and English caption length, one aggregate.

    With ``swap`` (the default) WIDTH and HEIGHT are exchanged first, so the
    reported WIDTH is the stored HEIGHT.  ``lenengtext`` is the code-point length
    of ENG_TEXT.
    """
    if swap:
        corpus = swap_columns(corpus, "WIDTH", "HEIGHT")
    fields = {
        "WIDTH": F.col("WIDTH"),
        "HEIGHT": F.col("HEIGHT"),
        "lenengtext": code_point_length("ENG_TEXT"),
    }
    ranges = {"WIDTH": SIZE_RANGES, "HEIGHT": SIZE_RANGES, "lenengtext": TEXT_RANGES}
    return range_counts(corpus, fields, ranges, include_rows=True, group_by=group_by)


# --- jobs ------------------------------------------------------------------------------


def merge_corpus_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    seed: int = SEED,
    partitions: int = OUTPUT_PARTITIONS,
) -> DataFrame:
    """Merge the two translated corpora and write them, shuffled, in ``partitions`` partitions.

    Both inputs are read skipping unreadable files; columns are matched by name
    (LANGUAGE is NULL for the additional corpus, which lacks it).  The write
    refuses an existing folder.  The default of 128 output files suits corpora
    of up to a few hundred gigabytes; for larger ones pass about one partition
    per gigabyte, since each output file is written by one task.
    """
    output = output or fresh_dir(spark, "merged")
    merged = merge_corpora(
        _tolerant(spark, tables_dir, MAIN), _tolerant(spark, tables_dir, ADDITIONAL), seed, partitions
    )
    write_once(merged, output)
    # Reading files back does not keep their order.
    return spark.read.parquet(output).orderBy(seeded_sort_key(seed, KEY), *KEY)


def attach_scores_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, partitions: int = OUTPUT_PARTITIONS
) -> DataFrame:
    """Left-join the aesthetic score onto the main corpus by hash and write ``partitions`` partitions."""
    output = output or fresh_dir(spark, "scored")
    corpus = _tolerant(spark, tables_dir, MAIN)
    scores = project_columns(_tolerant(spark, tables_dir, SCORES), ["hash", "prediction"])
    write_once(attach_scores(corpus, scores), output, partitions=partitions)
    return spark.read.parquet(output)


def corpus_build_chain(
    spark: SparkSession, tables_dir: str, output: str | None = None, partitions: int = OUTPUT_PARTITIONS
) -> DataFrame:
    """Release build: merge and dedup both corpora, attach scores, profile the merged corpus.

    Writes ``merged/``, ``scored/`` (``partitions`` partitions each) and ``profile/`` under
    ``output``, each refusing an existing folder.  Each stage reads the previous
    stage's written table, which also cuts the lineage.  Returns the scored corpus.
    """
    output = output or fresh_dir(spark, "release")
    merged_dir = path_join(output, "merged")
    scored_dir = path_join(output, "scored")
    profile_dir = path_join(output, "profile")
    merged = merge_corpora(
        _tolerant(spark, tables_dir, MAIN), _tolerant(spark, tables_dir, ADDITIONAL), SEED, partitions
    )
    write_once(merged, merged_dir)
    merged = spark.read.parquet(merged_dir)
    scores = project_columns(_tolerant(spark, tables_dir, SCORES), ["hash", "prediction"])
    write_once(attach_scores(merged, scores), scored_dir, partitions=partitions)
    write_once(with_millions_label(profile(merged)), profile_dir, partitions=1)
    return spark.read.parquet(scored_dir)


def profile_corpus_job(spark: SparkSession, tables_dir: str, swap: bool = True) -> DataFrame:
    """The 16-row profile of the main corpus with millions labels, from one scan."""
    return with_millions_label(profile(read_table(spark, tables_dir, MAIN), swap=swap))


def dedup_url_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (URL, TEXT) of the main corpus, the first by SAMPLE_ID then every column."""
    main = read_table(spark, tables_dir, MAIN)
    return dedup_by_key(main, KEY, survivor_order(main))


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both corpora appended with columns matched by name, LANGUAGE NULL where missing."""
    return union_all(read_table(spark, tables_dir, MAIN), read_table(spark, tables_dir, ADDITIONAL))


def left_join_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The additional corpus with the aesthetic score joined on hash."""
    scores = project_columns(read_table(spark, tables_dir, SCORES), ["hash", "prediction"])
    return attach_scores(read_table(spark, tables_dir, ADDITIONAL), scores)


def project_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only prediction and hash of the score table, in that order."""
    return project_columns(read_table(spark, tables_dir, SCORES), ["prediction", "hash"])


def swap_width_height(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captions with WIDTH and HEIGHT values exchanged, names and positions kept."""
    return swap_columns(read_table(spark, tables_dir, "multi_captions"), "WIDTH", "HEIGHT")


def filter_size_range(
    spark: SparkSession, tables_dir: str, lo: int = 128, hi: int | None = 256, column: str = "WIDTH"
) -> DataFrame:
    """Captions whose WIDTH lies in ``[lo, hi]``, or is at least ``lo`` when ``hi`` is None."""
    return filter_range(read_table(spark, tables_dir, "multi_captions"), column, lo, hi)


def filter_one_language(spark: SparkSession, tables_dir: str, lang: str = "de") -> DataFrame:
    """Captions whose LANGUAGE is exactly ``lang``."""
    return filter_language(read_table(spark, tables_dir, "multi_captions"), lang)


def caption_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SAMPLE_ID, ENG_TEXT and its length in code points, per main-corpus row."""
    main = read_table(spark, tables_dir, MAIN)
    return main.select("SAMPLE_ID", "ENG_TEXT", code_point_length("ENG_TEXT").alias("lenengtext"))


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Captions with ``position``, their place in the order of MD5('<seed>:' + SAMPLE_ID)."""
    return shuffled_positions(read_table(spark, tables_dir, "multi_captions"), seed, ["SAMPLE_ID"])


def rebalance_partitions(
    spark: SparkSession, tables_dir: str, partitions: int = OUTPUT_PARTITIONS
) -> DataFrame:
    """Rows per partition after spreading the main corpus round-robin over 128 partitions."""
    return partition_sizes(rebalance(read_table(spark, tables_dir, MAIN), partitions), partitions)


def validate_merge_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column name: type and position in each corpus (NULL where absent).

    Built from the two tables' schemas, one row per column.
    """
    main = read_table(spark, tables_dir, MAIN)
    additional = read_table(spark, tables_dir, ADDITIONAL)
    return spark.createDataFrame(schema_comparison(main, additional), SCHEMA_COMPARISON_SCHEMA)


def append_new_rows_to_corpus(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the additional corpus into the deduplicated main corpus and write the new version.

    Existing rows stay as they are; only keys not yet present are added, one row
    each by the fixed survivor order.
    """
    output = output or fresh_dir(spark, "corpus-version")
    main = read_table(spark, tables_dir, MAIN)
    existing = dedup_by_key(main, KEY, survivor_order(main))
    batch = read_table(spark, tables_dir, ADDITIONAL)
    order = survivor_order(existing)
    write_once(append_new_rows(existing, batch, KEY, order), output)
    return spark.read.parquet(output)


def write_once_scores(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the score table to a new folder, show a second write is refused, read it back."""
    output = output or fresh_dir(spark, "scores")
    scores = read_table(spark, tables_dir, SCORES)
    write_once(scores, output)
    try:
        write_once(scores.limit(1), output)
    except Exception as exc:  # the refusal is the expected outcome
        if "already exists" not in str(exc).lower() and "path_already_exists" not in str(exc).lower():
            raise
    else:
        raise RuntimeError(f"a second write to {output} was not refused")
    return spark.read.parquet(output)


# --- SQL statements of the same results -----------------------------------------------------

_ALL_MAIN = "SAMPLE_ID, URL, TEXT, LANGUAGE, HEIGHT, WIDTH, NSFW, similarity, hash, ENG_TEXT"
_ORDER_MAIN = (
    "SAMPLE_ID, URL NULLS FIRST, TEXT NULLS FIRST, LANGUAGE NULLS FIRST, HEIGHT NULLS FIRST, "
    "WIDTH NULLS FIRST, NSFW NULLS FIRST, similarity NULLS FIRST, hash NULLS FIRST, "
    "ENG_TEXT NULLS FIRST"
)

DEDUP_URL_TEXT_SQL = f"""
SELECT {_ALL_MAIN} FROM (
  SELECT *, row_number() OVER (PARTITION BY URL, TEXT ORDER BY {_ORDER_MAIN}) AS rn
  FROM translated_main) t
WHERE rn = 1
"""

UNION_BY_NAME_SQL = f"""
SELECT {_ALL_MAIN} FROM translated_main
UNION ALL
SELECT SAMPLE_ID, URL, TEXT, CAST(NULL AS VARCHAR) AS LANGUAGE, HEIGHT, WIDTH, NSFW, similarity,
       hash, ENG_TEXT
FROM translated_additional
"""

ATTACH_SCORES_SQL = """
SELECT m.hash, m.SAMPLE_ID, m.URL, m.TEXT, m.LANGUAGE, m.HEIGHT, m.WIDTH, m.NSFW, m.similarity,
       m.ENG_TEXT, s.prediction
FROM translated_main m LEFT JOIN aesthetic_scores s ON m.hash = s.hash
"""

LEFT_JOIN_SCORES_SQL = """
SELECT a.hash, a.SAMPLE_ID, a.URL, a.TEXT, a.ENG_TEXT, a.WIDTH, a.HEIGHT, a.similarity, a.NSFW,
       s.prediction
FROM translated_additional a LEFT JOIN aesthetic_scores s ON a.hash = s.hash
"""

CORPUS_BUILD_CHAIN_SQL = f"""
WITH u AS (
  {UNION_BY_NAME_SQL}
), merged AS (
  SELECT {_ALL_MAIN} FROM (
    SELECT *, row_number() OVER (PARTITION BY URL, TEXT ORDER BY {_ORDER_MAIN}) AS rn FROM u) t
  WHERE rn = 1
)
SELECT m.hash, m.SAMPLE_ID, m.URL, m.TEXT, m.LANGUAGE, m.HEIGHT, m.WIDTH, m.NSFW, m.similarity,
       m.ENG_TEXT, s.prediction
FROM merged m LEFT JOIN aesthetic_scores s ON m.hash = s.hash
"""

PROJECT_SCORES_SQL = "SELECT prediction, hash FROM aesthetic_scores"

SWAP_WIDTH_HEIGHT_SQL = """
SELECT SAMPLE_ID, source_file, row_index, URL, TEXT, LANGUAGE, HEIGHT AS WIDTH, WIDTH AS HEIGHT,
       similarity, NSFW, hash
FROM multi_captions
"""

FILTER_SIZE_RANGE_SQL = "SELECT * FROM multi_captions WHERE WIDTH BETWEEN 128 AND 256"

FILTER_ONE_LANGUAGE_SQL = "SELECT * FROM multi_captions WHERE LANGUAGE = 'de'"

CAPTION_LENGTH_SQL = (
    "SELECT SAMPLE_ID, ENG_TEXT, CAST(length(ENG_TEXT) AS INTEGER) AS lenengtext FROM translated_main"
)

SEEDED_SHUFFLE_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY md5('42:' || CAST(SAMPLE_ID AS VARCHAR)), SAMPLE_ID) - 1
               AS BIGINT) AS position
FROM multi_captions
"""

APPEND_NEW_ROWS_TO_CORPUS_SQL = f"""
WITH existing AS ({DEDUP_URL_TEXT_SQL}),
batch AS (
  SELECT SAMPLE_ID, URL, TEXT, CAST(NULL AS VARCHAR) AS LANGUAGE, HEIGHT, WIDTH, NSFW, similarity,
         hash, ENG_TEXT
  FROM translated_additional a
  WHERE NOT EXISTS (SELECT 1 FROM existing e
                    WHERE e.URL IS NOT DISTINCT FROM a.URL AND e.TEXT IS NOT DISTINCT FROM a.TEXT)
)
SELECT * FROM existing
UNION ALL
SELECT {_ALL_MAIN} FROM (
  SELECT *, row_number() OVER (PARTITION BY URL, TEXT ORDER BY {_ORDER_MAIN}) AS rn FROM batch) b
WHERE rn = 1
"""

WRITE_ONCE_SCORES_SQL = "SELECT hash, prediction FROM aesthetic_scores"


def profile_sql(table: str, swap: bool = True) -> str:
    width, height = ("HEIGHT", "WIDTH") if swap else ("WIDTH", "HEIGHT")
    parts = [
        f"SELECT 'rows' AS field, CAST(NULL AS INTEGER) AS lo, CAST(NULL AS INTEGER) AS hi, "
        f"CAST(count(*) AS BIGINT) AS n FROM {table}"
    ]
    fields = [("WIDTH", width, SIZE_RANGES), ("HEIGHT", height, SIZE_RANGES),
              ("lenengtext", "length(ENG_TEXT)", TEXT_RANGES)]
    for name, expr, ranges in fields:
        for lo, hi in ranges:
            cond = f"{expr} >= {lo}" if hi is None else f"{expr} BETWEEN {lo} AND {hi}"
            hi_sql = "CAST(NULL AS INTEGER)" if hi is None else f"CAST({hi} AS INTEGER)"
            parts.append(
                f"SELECT '{name}', CAST({lo} AS INTEGER), {hi_sql}, "
                f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_CORPUS_SQL = f"""
SELECT field, lo, hi, n, CAST(n // 1000000 AS VARCHAR) || 'M (' || CAST(n AS VARCHAR) || ')' AS label
FROM ({profile_sql('translated_main')}) p
"""
