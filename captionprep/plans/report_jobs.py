"""Reports on the caption tables: counts, ranges, languages, deciles, data quality.

Each public function of ``(spark, tables_dir)`` reads the named tables and
returns a small report DataFrame.  All of them are aggregates with map-side
partial aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from captionprep.functions.text import code_point_length, millions_label, translation_failures
from captionprep.operators.corpus import union_all
from captionprep.operators.languages import split_supported, with_supported_flag
from captionprep.operators.stats import (
    SIZE_RANGES,
    TEXT_RANGES,
    approx_deciles,
    count_rows_per_file as _count_rows_per_file,
    distinct_values,
    exact_deciles as _exact_deciles,
    range_counts as _range_counts,
)
from captionprep.plans.corpus_jobs import profile
from captionprep.sources.parquet import read_table

CORPUS_TABLES = [
    "multi_captions",
    "nolang_captions",
    "translated_main",
    "translated_additional",
    "aesthetic_scores",
]
# Unicode White_Space: the separators (category Z), tab to carriage return, and NEL.
WHITE_SPACE_ONLY = r"^[\p{Z}\t\n\x{0B}\f\r\x{85}]+$"

CAPTION_TABLES = ["multi_captions", "nolang_captions", "translated_main", "translated_additional"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- counts and ranges ------------------------------------------------------------------------


def range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15 range counts of the raw captions: WIDTH, HEIGHT (no swap) and TEXT length."""
    df = read_table(spark, tables_dir, "multi_captions")
    fields = {"WIDTH": "WIDTH", "HEIGHT": "HEIGHT", "text_length": code_point_length("TEXT")}
    ranges = {"WIDTH": SIZE_RANGES, "HEIGHT": SIZE_RANGES, "text_length": TEXT_RANGES}
    return _range_counts(df, fields, ranges)


def count_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per caption file, plus the total under a NULL file name."""
    return _count_rows_per_file(read_table(spark, tables_dir, "multi_captions"))


def format_millions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per caption file with their millions label."""
    counts = read_table(spark, tables_dir, "multi_captions").groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    return counts.withColumn("label", millions_label("n_rows"))


def row_counts_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and millions label of every corpus table."""
    frames = [
        read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select(F.lit(t).alias("table_name"), "n_rows")
        for t in CORPUS_TABLES
    ]
    return _union(frames).withColumn("label", millions_label("n_rows"))


def profile_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 profile numbers for each LANGUAGE of the main corpus, in one grouped aggregate."""
    return profile(read_table(spark, tables_dir, "translated_main"), group_by=["LANGUAGE"])


def caption_vs_translation_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length ranges of TEXT and of ENG_TEXT in the main corpus, side by side."""
    df = read_table(spark, tables_dir, "translated_main")
    fields = {"TEXT": code_point_length("TEXT"), "ENG_TEXT": code_point_length("ENG_TEXT")}
    return _range_counts(df, fields, {"TEXT": TEXT_RANGES, "ENG_TEXT": TEXT_RANGES})


# --- languages ----------------------------------------------------------------------------------


def distinct_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language codes present in the captions, NULL included once."""
    return distinct_values(read_table(spark, tables_dir, "multi_captions"), "LANGUAGE")


def language_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share of all rows, and model support per LANGUAGE."""
    captions = read_table(spark, tables_dir, "multi_captions")
    counts = captions.groupBy("LANGUAGE").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    flagged = with_supported_flag(counts, read_table(spark, tables_dir, "model_languages"))
    ones = captions.select(F.lit(1).cast("bigint").alias("n_rows"))
    return flagged.select("LANGUAGE", "n_rows", _share("n_rows", ones).alias("share"), "supported")


def _share(count_col: str, counts: DataFrame):
    """``count_col`` over the sum of ``counts[count_col]``, a scalar subquery evaluated once.

    The total is a partial-aggregated sum, so no step gathers the groups into one task.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return (F.col(count_col) / total).cast("double")


def rejected_language_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rejected LANGUAGE (NULL as one group): rows left out of translation, and those without TEXT."""
    captions = read_table(spark, tables_dir, "multi_captions")
    _, rejected = split_supported(captions, read_table(spark, tables_dir, "model_languages"))
    return rejected.groupBy("LANGUAGE").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("TEXT").isNull()).cast("bigint").alias("n_null_text"),
    )


# --- deciles ----------------------------------------------------------------------------------------


def exact_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine exact deciles of the captions' crawl similarity, by the position rule."""
    df = read_table(spark, tables_dir, "multi_captions")
    return _exact_deciles(df, "similarity", value_name="value")


def score_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine exact deciles of the score over the scored rows of the main corpus."""
    corpus = read_table(spark, tables_dir, "translated_main").groupBy("hash").agg(F.count(F.lit(1)).alias("rows"))
    scores = read_table(spark, tables_dir, "aesthetic_scores").groupBy("hash", "prediction").agg(
        F.count(F.lit(1)).alias("times")
    )
    # Counted before the join, so a hash held by very many rows is one row of it.
    scored = corpus.join(scores, "hash").withColumn("n", F.col("rows") * F.col("times"))
    return _exact_deciles(scored, "prediction", value_name="prediction", weight="n")


def approx_score_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the score table (rank error within 1%)."""
    scores = read_table(spark, tables_dir, "aesthetic_scores")
    return approx_deciles(scores, "prediction", value_name="prediction")


def approx_length_deciles_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of caption length per LANGUAGE (rank error within 1%)."""
    captions = read_table(spark, tables_dir, "multi_captions")
    return approx_deciles(
        captions,
        code_point_length("TEXT"),
        groups=["LANGUAGE"],
        value_name="text_length",
        value_type="int",
        drop_nan=False,
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct URLs and (URL, TEXT) keys, NULL equal to NULL.

    A NULL marker goes into each key so that (NULL, 'a') and ('a', NULL) stay apart.
    """
    def key(df):
        return F.struct(
            F.col("URL").isNull(), F.col("URL"), F.col("TEXT").isNull(), F.col("TEXT")
        )

    multi = read_table(spark, tables_dir, "multi_captions")
    both = union_all(
        read_table(spark, tables_dir, "translated_main").select("URL", "TEXT"),
        read_table(spark, tables_dir, "translated_additional").select("URL", "TEXT"),
    )
    a = multi.agg(
        F.approx_count_distinct("URL", rsd).alias("multi_urls"),
        F.approx_count_distinct(key(multi), rsd).alias("multi_url_text"),
    )
    b = both.agg(F.approx_count_distinct(key(both), rsd).alias("merged_url_text"))
    rows = a.unionByName(b, allowMissingColumns=True)
    wide = rows.agg(*[F.max(c).alias(c) for c in ["multi_urls", "multi_url_text", "merged_url_text"]])
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("estimate"))
                    for m in ["multi_urls", "multi_url_text", "merged_url_text"]
                ]
            )
        )
    )


# --- data quality -------------------------------------------------------------------------------------


def _key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    main = read_table(spark, tables_dir, "translated_main").select(
        "URL", "TEXT", "SAMPLE_ID", F.lit(1).alias("_m"), F.lit(0).alias("_a")
    )
    add = read_table(spark, tables_dir, "translated_additional").select(
        "URL", "TEXT", "SAMPLE_ID", F.lit(0).alias("_m"), F.lit(1).alias("_a")
    )
    return main.unionByName(add)


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(URL, TEXT) keys held by two or more rows of both corpora, with where they occur.

    Distinct samples are counted in two aggregation steps (per key and sample,
    then per key), so a hot key is reduced before any shuffle.
    """
    per_sample = _key_rows(spark, tables_dir).groupBy("URL", "TEXT", "SAMPLE_ID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_m").alias("_nm"), F.sum("_a").alias("_na")
    )
    per_key = per_sample.groupBy("URL", "TEXT").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
        F.sum("_nm").cast("bigint").alias("n_main"),
        F.sum("_na").cast("bigint").alias("n_additional"),
    )
    return per_key.where(F.col("n_rows") >= 2)


def overlap_main_additional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (URL, TEXT) keys only in the main corpus, only in the additional one, and in both."""
    per_key = _key_rows(spark, tables_dir).groupBy("URL", "TEXT").agg(
        F.max("_m").alias("_m"), F.max("_a").alias("_a")
    )
    side = (
        F.when((F.col("_m") == 1) & (F.col("_a") == 1), "both")
        .when(F.col("_m") == 1, "main_only")
        .otherwise("additional_only")
    )
    counts = per_key.groupBy(side.alias("side")).agg(F.count(F.lit(1)).cast("bigint").alias("n_keys"))
    sides = spark.createDataFrame([("main_only",), ("additional_only",), ("both",)], "side string")
    return sides.join(counts, "side", "left").select(
        "side", F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys")
    )


def top_urls(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` image URLs with most caption rows, with distinct captions and rank.

    Two aggregation steps (per URL and caption, then per URL) and a distributed
    top-k; the ranking window sees only the ``k`` winners.
    """
    captions = read_table(spark, tables_dir, "multi_captions").where(F.col("URL").isNotNull())
    per_text = captions.groupBy("URL", "TEXT").agg(F.count(F.lit(1)).alias("_n"))
    per_url = per_text.groupBy("URL").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count("TEXT").cast("bigint").alias("n_texts"),
    )
    top = per_url.orderBy(F.col("n_rows").desc(), F.col("URL").asc()).limit(int(k))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("n_rows").desc(), F.col("URL").asc())
    return top.select("URL", "n_rows", "n_texts", F.row_number().over(w).cast("int").alias("rank"))


def null_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and empty key values per caption table."""
    frames = []
    for t in CAPTION_TABLES:
        df = read_table(spark, tables_dir, t)
        text = F.col("TEXT")
        blank = text.isNotNull() & (text != "") & text.rlike(WHITE_SPACE_ONLY)
        frames.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                F.count_if(F.col("URL").isNull()).cast("bigint").alias("n_null_url"),
                F.count_if(text.isNull()).cast("bigint").alias("n_null_text"),
                F.count_if(text == "").cast("bigint").alias("n_empty_text"),
                F.count_if(blank).cast("bigint").alias("n_blank_text"),
                F.count_if(F.col("hash").isNull()).cast("bigint").alias("n_null_hash"),
            ).select(F.lit(t).alias("table_name"), "*")
        )
    return _union(frames)


def duplicate_score_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes scored two or more times, with the lowest and highest score."""
    scores = read_table(spark, tables_dir, "aesthetic_scores").where(F.col("hash").isNotNull())
    return scores.groupBy("hash").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scores"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
    ).where(F.col("n_scores") >= 2)


def orphan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows whose non-NULL hash matches no row of either translated corpus.

    The corpus hashes are made distinct first (a partial aggregate), so hot
    hashes shrink before the anti-join shuffles.
    """
    scores = read_table(spark, tables_dir, "aesthetic_scores").where(F.col("hash").isNotNull())
    hashes = (
        read_table(spark, tables_dir, "translated_main").select("hash")
        .unionByName(read_table(spark, tables_dir, "translated_additional").select("hash"))
        .where(F.col("hash").isNotNull())
        .distinct()
    )
    return scores.join(hashes, "hash", "left_anti").select("hash", "prediction")


def score_coverage_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and scored rows per LANGUAGE of the main corpus.

    The corpus is pre-aggregated to (LANGUAGE, hash) counts before it meets the
    distinct scored hashes, so repeated hashes do not shuffle row by row.
    """
    corpus = read_table(spark, tables_dir, "translated_main")
    per_hash = corpus.groupBy("LANGUAGE", "hash").agg(F.count(F.lit(1)).alias("_n"))
    scored = (
        read_table(spark, tables_dir, "aesthetic_scores").select("hash")
        .where(F.col("hash").isNotNull()).distinct().withColumn("_hit", F.lit(1))
    )
    joined = per_hash.join(scored, "hash", "left")
    return joined.groupBy("LANGUAGE").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("_hit") == 1, F.col("_n")).otherwise(0)).cast("bigint").alias("n_scored"),
    )


def untranslated_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty, unchanged and degenerate (one word repeated 8+ times) translations."""
    frames = []
    for t in ["translated_main", "translated_additional"]:
        df = read_table(spark, tables_dir, t)
        failures = translation_failures()
        frames.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                *[F.count_if(found).cast("bigint").alias(f"n_{kind}") for kind, found in failures.items()],
            ).select(F.lit(t).alias("table_name"), "*")
        )
    return _union(frames)


def translation_length_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean caption and translation lengths, and their mean ratio, per LANGUAGE."""
    df = read_table(spark, tables_dir, "translated_main").where(
        F.col("TEXT").isNotNull() & F.col("ENG_TEXT").isNotNull() & (F.col("TEXT") != "")
    )
    lt = code_point_length("TEXT").cast("double")
    le = code_point_length("ENG_TEXT").cast("double")
    return df.groupBy("LANGUAGE").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(lt).alias("mean_text_length"),
        F.avg(le).alias("mean_eng_length"),
        F.avg(le / lt).alias("mean_ratio"),
    )


# --- SQL statements of the same results ------------------------------------------------------

RANGE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS field, CAST({lo} AS INTEGER) AS lo, "
    + ("CAST(NULL AS INTEGER)" if hi is None else f"CAST({hi} AS INTEGER)")
    + " AS hi, CAST(count(*) FILTER (WHERE "
    + (f"{expr} >= {lo}" if hi is None else f"{expr} BETWEEN {lo} AND {hi}")
    + ") AS BIGINT) AS n FROM multi_captions"
    for name, expr, ranges in [
        ("WIDTH", "WIDTH", SIZE_RANGES),
        ("HEIGHT", "HEIGHT", SIZE_RANGES),
        ("text_length", "length(TEXT)", TEXT_RANGES),
    ]
    for lo, hi in ranges
)

CAPTION_VS_TRANSLATION_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS field, CAST({lo} AS INTEGER) AS lo, "
    + ("CAST(NULL AS INTEGER)" if hi is None else f"CAST({hi} AS INTEGER)")
    + " AS hi, CAST(count(*) FILTER (WHERE "
    + (f"length({name}) >= {lo}" if hi is None else f"length({name}) BETWEEN {lo} AND {hi}")
    + ") AS BIGINT) AS n FROM translated_main"
    for name in ["TEXT", "ENG_TEXT"]
    for lo, hi in TEXT_RANGES
)

COUNT_ROWS_PER_FILE_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows FROM multi_captions GROUP BY source_file
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT) FROM multi_captions
"""

FORMAT_MILLIONS_SQL = """
SELECT source_file, n_rows, CAST(n_rows // 1000000 AS VARCHAR) || 'M (' || CAST(n_rows AS VARCHAR) || ')' AS label
FROM (SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows FROM multi_captions GROUP BY source_file) t
"""

ROW_COUNTS_LABELLED_SQL = "SELECT table_name, n_rows, CAST(n_rows // 1000000 AS VARCHAR) || 'M (' || CAST(n_rows AS VARCHAR) || ')' AS label FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}" for t in CORPUS_TABLES
) + "\n) c"

PROFILE_BY_LANGUAGE_SQL = "\nUNION ALL\n".join(
    [
        "SELECT LANGUAGE, 'rows' AS field, CAST(NULL AS INTEGER) AS lo, CAST(NULL AS INTEGER) AS hi, "
        "CAST(count(*) AS BIGINT) AS n FROM translated_main GROUP BY LANGUAGE"
    ]
    + [
        f"SELECT LANGUAGE, '{name}', CAST({lo} AS INTEGER), "
        + ("CAST(NULL AS INTEGER)" if hi is None else f"CAST({hi} AS INTEGER)")
        + ", CAST(count(*) FILTER (WHERE "
        + (f"{expr} >= {lo}" if hi is None else f"{expr} BETWEEN {lo} AND {hi}")
        + ") AS BIGINT) FROM translated_main GROUP BY LANGUAGE"
        for name, expr, ranges in [
            ("WIDTH", "HEIGHT", SIZE_RANGES),
            ("HEIGHT", "WIDTH", SIZE_RANGES),
            ("lenengtext", "length(ENG_TEXT)", TEXT_RANGES),
        ]
        for lo, hi in ranges
    ]
)

DISTINCT_LANGUAGES_SQL = "SELECT DISTINCT LANGUAGE FROM multi_captions"

LANGUAGE_DISTRIBUTION_SQL = """
SELECT c.LANGUAGE, c.n_rows, CAST(c.n_rows AS DOUBLE) / sum(c.n_rows) OVER () AS share,
       EXISTS (SELECT 1 FROM model_languages m WHERE m.lang_code = c.LANGUAGE) AS supported
FROM (SELECT LANGUAGE, CAST(count(*) AS BIGINT) AS n_rows FROM multi_captions GROUP BY LANGUAGE) c
"""

REJECTED_LANGUAGE_ROWS_SQL = """
SELECT LANGUAGE, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE TEXT IS NULL) AS BIGINT) AS n_null_text
FROM multi_captions c
WHERE NOT EXISTS (SELECT 1 FROM model_languages m WHERE m.lang_code = c.LANGUAGE)
GROUP BY LANGUAGE
"""


def _deciles_sql(series: str, value: str) -> str:
    """Position rule over a one-column series ``v``: element at i * (n div 10), ascending."""
    return f"""
WITH s AS ({series}),
r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS pos, count(*) OVER () AS n FROM s)
SELECT CAST(i * 10 AS INTEGER) AS percent, CAST(r.v AS DOUBLE) AS {value}
FROM range(1, 10) t(i) JOIN r ON r.pos = i * (r.n // 10)
"""


EXACT_DECILES_SQL = _deciles_sql(
    "SELECT similarity AS v FROM multi_captions WHERE similarity IS NOT NULL", "value"
)

SCORE_DECILES_SQL = _deciles_sql(
    "SELECT s.prediction AS v FROM translated_main m JOIN aesthetic_scores s ON m.hash = s.hash "
    "WHERE s.prediction IS NOT NULL",
    "prediction",
)

DUPLICATE_KEY_REPORT_SQL = """
WITH k AS (
  SELECT URL, TEXT, SAMPLE_ID, 1 AS m, 0 AS a FROM translated_main
  UNION ALL
  SELECT URL, TEXT, SAMPLE_ID, 0, 1 FROM translated_additional)
SELECT URL, TEXT, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT SAMPLE_ID) AS BIGINT) AS n_samples,
       CAST(sum(m) AS BIGINT) AS n_main, CAST(sum(a) AS BIGINT) AS n_additional
FROM k GROUP BY URL, TEXT HAVING count(*) >= 2
"""

OVERLAP_MAIN_ADDITIONAL_SQL = """
WITH k AS (
  SELECT URL, TEXT, max(m) AS m, max(a) AS a FROM (
    SELECT URL, TEXT, 1 AS m, 0 AS a FROM translated_main
    UNION ALL SELECT URL, TEXT, 0, 1 FROM translated_additional) u
  GROUP BY URL, TEXT)
SELECT s.side, CAST(count(k.m) AS BIGINT) AS n_keys
FROM (VALUES ('main_only'), ('additional_only'), ('both')) s(side)
LEFT JOIN k ON s.side = CASE WHEN k.m = 1 AND k.a = 1 THEN 'both'
                             WHEN k.m = 1 THEN 'main_only' ELSE 'additional_only' END
GROUP BY s.side
"""

TOP_URLS_SQL = """
SELECT URL, n_rows, n_texts, CAST(row_number() OVER (ORDER BY n_rows DESC, URL) AS INTEGER) AS rank
FROM (SELECT URL, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT TEXT) AS BIGINT) AS n_texts
      FROM multi_captions WHERE URL IS NOT NULL GROUP BY URL) u
ORDER BY n_rows DESC, URL LIMIT 20
"""

DUPLICATE_SCORE_KEYS_SQL = """
SELECT hash, CAST(count(*) AS BIGINT) AS n_scores, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction
FROM aesthetic_scores WHERE hash IS NOT NULL GROUP BY hash HAVING count(*) >= 2
"""

ORPHAN_SCORES_SQL = """
SELECT hash, prediction FROM aesthetic_scores s
WHERE hash IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM translated_main m WHERE m.hash = s.hash)
  AND NOT EXISTS (SELECT 1 FROM translated_additional a WHERE a.hash = s.hash)
"""

SCORE_COVERAGE_BY_LANGUAGE_SQL = """
SELECT LANGUAGE, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE hash IN (SELECT hash FROM aesthetic_scores WHERE hash IS NOT NULL))
            AS BIGINT) AS n_scored
FROM translated_main GROUP BY LANGUAGE
"""

UNTRANSLATED_ROWS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE TEXT IS NOT NULL AND ENG_TEXT IS NULL) AS BIGINT) AS n_missing,
  CAST(count(*) FILTER (WHERE TEXT <> '' AND ENG_TEXT = '') AS BIGINT) AS n_empty,
  CAST(count(*) FILTER (WHERE TEXT <> '' AND ENG_TEXT = TEXT) AS BIGINT) AS n_unchanged,
  CAST(count(*) FILTER (WHERE len(string_split(ENG_TEXT, ' ')) >= 8
        AND string_split(ENG_TEXT, ' ')[1] <> ''
        AND len(list_distinct(string_split(ENG_TEXT, ' '))) = 1) AS BIGINT) AS n_repeated
FROM {t}"""
    for t in ["translated_main", "translated_additional"]
)

TRANSLATION_LENGTH_BY_LANGUAGE_SQL = """
SELECT LANGUAGE, CAST(count(*) AS BIGINT) AS n_rows,
       avg(CAST(length(TEXT) AS DOUBLE)) AS mean_text_length,
       avg(CAST(length(ENG_TEXT) AS DOUBLE)) AS mean_eng_length,
       avg(CAST(length(ENG_TEXT) AS DOUBLE) / length(TEXT)) AS mean_ratio
FROM translated_main
WHERE TEXT IS NOT NULL AND ENG_TEXT IS NOT NULL AND TEXT <> ''
GROUP BY LANGUAGE
"""

NULL_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE URL IS NULL) AS BIGINT) AS n_null_url,
  CAST(count(*) FILTER (WHERE TEXT IS NULL) AS BIGINT) AS n_null_text,
  CAST(count(*) FILTER (WHERE TEXT = '') AS BIGINT) AS n_empty_text,
  CAST(count(*) FILTER (WHERE TEXT <> '' AND regexp_matches(TEXT, '{WHITE_SPACE_ONLY}')) AS BIGINT)
    AS n_blank_text,
  CAST(count(*) FILTER (WHERE hash IS NULL) AS BIGINT) AS n_null_hash
FROM {t}"""
    for t in CAPTION_TABLES
)


# --- further corpus reports ----------------------------------------------------------------

# Host of an absolute URL: the text between '://' and the first '/', '?', '#' or ':'.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)"


def host_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption rows and distinct image URLs per image host, with each host's share of rows.

    Hosts are lower-cased; URLs without a recognisable host are left out.  The
    distinct URLs are counted in two aggregation steps (per host and URL, then per
    host), so a host holding a third of all rows is reduced map-side first.  The
    report shows which hosts a join on URL-derived keys would need to salt.
    """
    captions = read_table(spark, tables_dir, "multi_captions")
    host = F.lower(F.regexp_extract("URL", URL_HOST_PATTERN, 1))
    rows = captions.select(host.alias("host"), "URL").where(F.col("host") != "")
    per_url = rows.groupBy("host", "URL").agg(F.count(F.lit(1)).alias("_n"))
    per_host = per_url.groupBy("host").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_urls")
    )
    ones = rows.select(F.lit(1).cast("bigint").alias("n_rows"))
    return per_host.select("host", "n_rows", "n_urls", _share("n_rows", ones).alias("share"))


def nsfw_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LANGUAGE of the main corpus (NULL as one group): rows and counts of each NSFW tag."""
    df = read_table(spark, tables_dir, "translated_main")
    tag = F.col("NSFW")
    return df.groupBy("LANGUAGE").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(tag == "UNLIKELY").cast("bigint").alias("n_unlikely"),
        F.count_if(tag == "UNSURE").cast("bigint").alias("n_unsure"),
        F.count_if(tag == "NSFW").cast("bigint").alias("n_nsfw"),
        F.count_if(tag.isNull()).cast("bigint").alias("n_untagged"),
    )


# Aesthetic score cut-offs commonly used to select subsets of a scored corpus.
SCORE_CUTOFFS = [4.5, 5.0, 6.0, 6.5]


def score_thresholds_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LANGUAGE of the scored main corpus: rows, scored rows, and rows at or above each cut-off.

    The rows are those of the score join as released (a hash scored twice gives
    two rows), so the counts say how much of each language a subset filtered at
    a cut-off would keep.  Both tables are counted per hash before the join, so a hash
    held by very many rows is one row of it for each language.
    """
    corpus = read_table(spark, tables_dir, "translated_main").groupBy("LANGUAGE", "hash").agg(
        F.count(F.lit(1)).alias("rows")
    )
    p = F.col("prediction")
    reached = {f"n_at_least_{str(c).replace('.', '_')}": F.count_if(p >= F.lit(c)) for c in SCORE_CUTOFFS}
    counts = {"n_scored": F.count(p), **reached}
    scores = read_table(spark, tables_dir, "aesthetic_scores").groupBy("hash").agg(
        F.count(F.lit(1)).alias("times"), *[n.alias(name) for name, n in counts.items()]
    )
    return corpus.join(scores, "hash", "left").groupBy("LANGUAGE").agg(
        F.sum(F.col("rows") * F.coalesce("times", F.lit(1))).alias("n_rows"),
        *[F.sum(F.col("rows") * F.coalesce(name, F.lit(0))).alias(name) for name in counts],
    )


def shared_captions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` captions used for the most distinct image URLs, with rows and rank.

    A caption shared by many different images ("image", "photo", a shop's
    boilerplate) says little about any of them.  NULL and empty captions and rows
    without a URL are left out.  Two aggregation steps (per caption and URL, then
    per caption) reduce a caption held by a third of all rows map-side first; the
    top-k is distributed and the ranking window sees only the winners.  Ties go
    to more rows, then to the caption that sorts first.
    """
    captions = read_table(spark, tables_dir, "multi_captions").where(
        F.col("TEXT").isNotNull() & (F.col("TEXT") != "") & F.col("URL").isNotNull()
    )
    per_url = captions.groupBy("TEXT", "URL").agg(F.count(F.lit(1)).alias("_n"))
    per_text = per_url.groupBy("TEXT").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_urls"), F.sum("_n").cast("bigint").alias("n_rows")
    )
    order = [F.col("n_urls").desc(), F.col("n_rows").desc(), F.col("TEXT").asc()]
    top = per_text.orderBy(*order).limit(int(k))
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.select("TEXT", "n_urls", "n_rows", F.row_number().over(w).cast("int").alias("rank"))


# Writing systems told apart by the script report, in tie-break order, with the Unicode
# script classes of each (Java regex names; the SQL statement uses the same scripts).
SCRIPTS = {
    "Latin": ["Latin"],
    "Cyrillic": ["Cyrillic"],
    "CJK": ["Han", "Hiragana", "Katakana"],
    "Hangul": ["Hangul"],
    "Arabic": ["Arabic"],
    "Hebrew": ["Hebrew"],
    "Thai": ["Thai"],
    "Greek": ["Greek"],
    "Devanagari": ["Devanagari"],
}

# The script each language code is written in.  Codes ending in '-Latn' are Latin;
# codes not listed (such as 'und', or languages of other scripts) have no expectation.
LANGUAGE_SCRIPTS = {
    "Latin": [
        "af", "ast", "az", "br", "bs", "ca", "ceb", "co", "cs", "cy", "da", "de", "en", "es", "et",
        "ff", "fi", "fil", "fr", "fy", "ga", "gd", "gl", "ha", "haw", "hr", "ht", "hu", "id", "ig",
        "ilo", "is", "it", "jv", "la", "lb", "lg", "ln", "lt", "lv", "mg", "mi", "ms", "nl", "no",
        "ns", "oc", "pl", "pt", "ro", "sk", "sl", "so", "sq", "ss", "su", "sv", "sw", "tl", "tn",
        "tr", "uz", "vi", "wo", "xh", "yo", "zu",
    ],
    "Cyrillic": ["ba", "be", "bg", "kk", "mk", "mn", "ru", "uk"],
    "CJK": ["ja", "zh"],
    "Hangul": ["ko"],
    "Arabic": ["ar", "fa", "ps", "sd", "ur"],
    "Hebrew": ["he", "iw", "yi"],
    "Thai": ["th"],
    "Greek": ["el"],
    "Devanagari": ["hi", "mr", "ne"],
}


def _script_pattern(classes: list[str], java: bool) -> str:
    names = "".join((f"\\p{{Is{c}}}" if java else f"\\p{{{c}}}") for c in classes)
    return f"[{names}]"


def language_script_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LANGUAGE: captions whose letters are mostly in another script than the language's.

    A caption's script is the one of ``SCRIPTS`` with the most letters in it
    (ties to the earlier script); captions with none of those letters have no
    script.  A Russian-labelled caption written in Latin letters, or a German one
    in Cyrillic, is likely mislabelled and would be translated from the wrong
    language.  ``n_mismatch`` is NULL for languages without an expected script.
    One pass: the letter counts are built-in regex expressions in a grouped
    aggregate.
    """
    captions = read_table(spark, tables_dir, "multi_captions").where(F.col("TEXT").isNotNull())
    counts = {
        name: F.regexp_count(F.col("TEXT"), F.lit(_script_pattern(classes, java=True)))
        for name, classes in SCRIPTS.items()
    }
    top = F.greatest(*counts.values())
    dominant = None
    for name, c in reversed(list(counts.items())):
        dominant = F.when((c == top) & (top > 0), F.lit(name)).otherwise(dominant if dominant is not None else F.lit(None))
    pairs = [x for script, codes in LANGUAGE_SCRIPTS.items() for code in codes for x in (F.lit(code), F.lit(script))]
    expected = F.when(F.col("LANGUAGE").endswith("-Latn"), F.lit("Latin")).otherwise(
        F.element_at(F.create_map(*pairs), F.col("LANGUAGE"))
    )
    rows = captions.select("LANGUAGE", expected.alias("expected_script"), dominant.alias("_script"))
    return rows.groupBy("LANGUAGE", "expected_script").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("_script").cast("bigint").alias("n_scripted"),
        F.when(
            F.col("expected_script").isNotNull(),
            F.count_if(F.col("_script").isNotNull() & (F.col("_script") != F.col("expected_script"))),
        ).cast("bigint").alias("n_mismatch"),
    )


def _language_script_mismatch_sql() -> str:
    counts = ",\n  ".join(
        f"len(regexp_extract_all(TEXT, '{_script_pattern(classes, java=False)}')) AS c_{name}"
        for name, classes in SCRIPTS.items()
    )
    top = "greatest(" + ", ".join(f"c_{n}" for n in SCRIPTS) + ")"
    dominant = "CASE " + " ".join(f"WHEN c_{n} = {top} AND {top} > 0 THEN '{n}'" for n in SCRIPTS) + " END"
    expected = " ".join(
        f"WHEN LANGUAGE IN ({', '.join(repr(c) for c in codes)}) THEN '{script}'"
        for script, codes in LANGUAGE_SCRIPTS.items()
    )
    return f"""
WITH c AS (
  SELECT LANGUAGE,
  CASE WHEN LANGUAGE LIKE '%-Latn' THEN 'Latin' {expected} END AS expected_script,
  {counts}
  FROM multi_captions WHERE TEXT IS NOT NULL),
d AS (SELECT LANGUAGE, expected_script, {dominant} AS script FROM c)
SELECT LANGUAGE, expected_script, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(script) AS BIGINT) AS n_scripted,
       CAST(CASE WHEN expected_script IS NOT NULL
                 THEN count(*) FILTER (WHERE script IS NOT NULL AND script <> expected_script) END AS BIGINT)
         AS n_mismatch
FROM d GROUP BY LANGUAGE, expected_script
"""


LANGUAGE_SCRIPT_MISMATCH_SQL = _language_script_mismatch_sql()

def translation_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per LANGUAGE: samples in both translated corpora and whether their two translations agree.

    A pair is a main-corpus row and an additional-corpus row with the same
    SAMPLE_ID, URL and caption (NULL equal to NULL), after identical copies are
    removed on each side.  The two corpora come from different translation runs;
    the merge keeps one row per URL and caption, so ``n_different`` counts the
    samples whose kept translation depends on which row survives.  Copies are
    removed by partial aggregates before the join, whose key is near-unique.
    """
    key = ["SAMPLE_ID", "URL", "TEXT"]
    main = read_table(spark, tables_dir, "translated_main").select(
        *key, "LANGUAGE", F.col("ENG_TEXT").alias("_main_eng")
    ).distinct()
    additional = read_table(spark, tables_dir, "translated_additional").select(
        *[F.col(c).alias(f"_a_{c}") for c in key], F.col("ENG_TEXT").alias("_additional_eng")
    ).distinct()
    cond = (
        (F.col("SAMPLE_ID") == F.col("_a_SAMPLE_ID"))
        & F.col("URL").eqNullSafe(F.col("_a_URL"))
        & F.col("TEXT").eqNullSafe(F.col("_a_TEXT"))
    )
    same = F.col("_main_eng").eqNullSafe(F.col("_additional_eng"))
    return main.join(additional, cond, "inner").groupBy("LANGUAGE").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.count_if(same).cast("bigint").alias("n_same"),
        F.count_if(~same).cast("bigint").alias("n_different"),
    )


def top_hashes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` corpus hashes held by the most main-corpus rows, with their score rows and rank.

    These are the keys the score join salts (each of its rows meets every score
    row of its hash), so the report shows how large ``hot_key_rows`` should be.
    Rows are counted per hash with a partial aggregate; the top-k is distributed;
    only the ``k`` winners are broadcast to pick their score counts.  Ties go to
    the smaller hash.
    """
    corpus = read_table(spark, tables_dir, "translated_main").where(F.col("hash").isNotNull())
    per_hash = corpus.groupBy("hash").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("hash").asc()]
    top = per_hash.orderBy(*order).limit(int(k))
    scores = read_table(spark, tables_dir, "aesthetic_scores").where(F.col("hash").isNotNull())
    counts = (
        scores.join(F.broadcast(top.select("hash")), "hash", "left_semi")
        .groupBy("hash").agg(F.count(F.lit(1)).cast("bigint").alias("n_scores"))
    )
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.join(counts, "hash", "left").select(
        "hash",
        "n_rows",
        F.coalesce("n_scores", F.lit(0)).cast("bigint").alias("n_scores"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


TOP_HASHES_SQL = """
WITH h AS (
  SELECT hash, CAST(count(*) AS BIGINT) AS n_rows FROM translated_main WHERE hash IS NOT NULL
  GROUP BY hash ORDER BY n_rows DESC, hash LIMIT 20),
s AS (SELECT hash, count(*) AS n_scores FROM aesthetic_scores WHERE hash IS NOT NULL GROUP BY hash)
SELECT h.hash, h.n_rows, CAST(coalesce(s.n_scores, 0) AS BIGINT) AS n_scores,
       CAST(row_number() OVER (ORDER BY h.n_rows DESC, h.hash) AS INTEGER) AS rank
FROM h LEFT JOIN s USING (hash)
"""

TRANSLATION_AGREEMENT_SQL = """
WITH m AS (SELECT DISTINCT SAMPLE_ID, URL, TEXT, LANGUAGE, ENG_TEXT FROM translated_main),
a AS (SELECT DISTINCT SAMPLE_ID, URL, TEXT, ENG_TEXT FROM translated_additional)
SELECT m.LANGUAGE, CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE m.ENG_TEXT IS NOT DISTINCT FROM a.ENG_TEXT) AS BIGINT) AS n_same,
       CAST(count(*) FILTER (WHERE m.ENG_TEXT IS DISTINCT FROM a.ENG_TEXT) AS BIGINT) AS n_different
FROM m JOIN a ON m.SAMPLE_ID = a.SAMPLE_ID AND m.URL IS NOT DISTINCT FROM a.URL
             AND m.TEXT IS NOT DISTINCT FROM a.TEXT
GROUP BY m.LANGUAGE
"""

SCORE_THRESHOLDS_BY_LANGUAGE_SQL = f"""
SELECT m.LANGUAGE, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(s.prediction) AS BIGINT) AS n_scored,
{",".join(f"  CAST(count(*) FILTER (WHERE s.prediction >= {c}) AS BIGINT) AS n_at_least_{str(c).replace('.', '_')}" for c in SCORE_CUTOFFS)}
FROM translated_main m LEFT JOIN aesthetic_scores s ON m.hash = s.hash
GROUP BY m.LANGUAGE
"""

SHARED_CAPTIONS_SQL = """
WITH t AS (
  SELECT TEXT, CAST(count(DISTINCT URL) AS BIGINT) AS n_urls, CAST(count(*) AS BIGINT) AS n_rows
  FROM multi_captions WHERE TEXT IS NOT NULL AND TEXT <> '' AND URL IS NOT NULL GROUP BY TEXT)
SELECT TEXT, n_urls, n_rows,
       CAST(row_number() OVER (ORDER BY n_urls DESC, n_rows DESC, TEXT) AS INTEGER) AS rank
FROM t ORDER BY n_urls DESC, n_rows DESC, TEXT LIMIT 20
"""

HOST_SHARE_REPORT_SQL = f"""
WITH h AS (
  SELECT lower(regexp_extract(URL, '{URL_HOST_PATTERN}', 1)) AS host, URL FROM multi_captions),
p AS (
  SELECT host, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT URL) AS BIGINT) AS n_urls
  FROM h WHERE host <> '' GROUP BY host)
SELECT host, n_rows, n_urls, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER () AS share FROM p
"""

NSFW_BY_LANGUAGE_SQL = """
SELECT LANGUAGE, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NSFW = 'UNLIKELY') AS BIGINT) AS n_unlikely,
       CAST(count(*) FILTER (WHERE NSFW = 'UNSURE') AS BIGINT) AS n_unsure,
       CAST(count(*) FILTER (WHERE NSFW = 'NSFW') AS BIGINT) AS n_nsfw,
       CAST(count(*) FILTER (WHERE NSFW IS NULL) AS BIGINT) AS n_untagged
FROM translated_main GROUP BY LANGUAGE
"""
