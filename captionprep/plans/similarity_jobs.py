"""Image-text embedding similarity before and after translation.

The vector table holds one row per matrix row: ``(variant, modality, part,
row_index, embedding)``.  Pairing is an equi-join on unique keys; the dot product
is a built-in higher-order expression evaluated in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.functions.vectors import has_nan, l2_norm
from captionprep.operators.similarity import (
    dot_similarity as _dot_similarity,
    pair_embeddings as _pair_embeddings,
    shape_report,
)
from captionprep.operators.stats import approx_deciles, exact_deciles
from captionprep.sources.parquet import read_table

VECTORS = "clip_vectors"


def similarities(vectors: DataFrame) -> DataFrame:
    """(variant, part, row_index, similarity) after validating the matrices."""
    return _dot_similarity(_pair_embeddings(vectors, validate=True))


def with_pairs(vectors: DataFrame) -> DataFrame:
    """Vectors of the variants that have both image and text vectors; others have no pairs to report."""
    both = vectors.groupBy("variant").agg(F.count_distinct("modality").alias("n")).where("n > 1")
    return vectors.join(both, "variant", "left_semi")


def similarity_report(vectors: DataFrame) -> DataFrame:
    """Nine exact deciles of the pair similarity per variant, by the position rule."""
    return exact_deciles(similarities(vectors), "similarity", groups=["variant"], value_name="similarity")


def pair_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image and text vectors of the same variant, part and row, side by side."""
    return _pair_embeddings(read_table(spark, tables_dir, VECTORS))


def dot_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dot product of each image vector with its paired text vector."""
    return similarities(read_table(spark, tables_dir, VECTORS))


def similarity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles of image-text similarity for the original and the translated captions."""
    return similarity_report(read_table(spark, tables_dir, VECTORS))


def approx_similarity_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate similarity deciles per variant, NaN pairs left out (rank error within 1%)."""
    sims = similarities(with_pairs(read_table(spark, tables_dir, VECTORS)))
    return approx_deciles(sims, "similarity", groups=["variant"], value_name="similarity")


def similarity_summary_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, NaN pairs, and mean, minimum and maximum of the other pairs, per variant."""
    sims = similarities(with_pairs(read_table(spark, tables_dir, VECTORS)))
    s = F.col("similarity")
    ok = F.when(~F.isnan(s), s)
    return sims.groupBy("variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.count_if(F.isnan(s)).cast("bigint").alias("n_nan"),
        F.avg(ok).alias("mean_similarity"),
        F.min(ok).alias("min_similarity"),
        F.max(ok).alias("max_similarity"),
    )


def embedding_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, vector lengths, NaN rows and pairability of every matrix."""
    return shape_report(read_table(spark, tables_dir, VECTORS)).select(
        "variant", "modality", "part", "n_rows", "min_dim", "max_dim", "n_nan_rows",
        "max_row_index", "matched",
    )


def embedding_norm_report(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """How many vectors are NaN or off unit length, and the norm range, per variant and modality."""
    v = read_table(spark, tables_dir, VECTORS).select(
        "variant", "modality", has_nan("embedding").alias("_nan"), l2_norm("embedding").alias("_norm")
    )
    good = F.when(~F.col("_nan"), F.col("_norm"))
    return v.groupBy("variant", "modality").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("_nan")).cast("bigint").alias("n_nan"),
        F.count_if(~F.col("_nan") & (F.abs(F.col("_norm") - 1.0) > tolerance)).cast("bigint").alias("n_not_unit"),
        F.min(good).alias("min_norm"),
        F.max(good).alias("max_norm"),
    )


# --- SQL statements of the same results ------------------------------------------------------

_PAIRS = """
SELECT i.variant, i.part, i.row_index, i.embedding AS img, t.embedding AS txt
FROM clip_vectors i JOIN clip_vectors t
  ON i.variant = t.variant AND i.part = t.part AND i.row_index = t.row_index
WHERE i.modality = 'image' AND t.modality = 'text'
"""

PAIR_EMBEDDINGS_SQL = _PAIRS

_DOT = (
    "list_reduce(list_transform(list_zip(img, txt), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)),"
    " lambda a, b: a + b)"
)

DOT_SIMILARITY_SQL = f"SELECT variant, part, row_index, {_DOT} AS similarity FROM ({_PAIRS}) p"

SIMILARITY_REPORT_JOB_SQL = f"""
WITH s AS ({DOT_SIMILARITY_SQL}),
r AS (SELECT variant, similarity, row_number() OVER (PARTITION BY variant ORDER BY similarity) - 1 AS pos,
             count(*) OVER (PARTITION BY variant) AS n FROM s)
SELECT r.variant, CAST(i * 10 AS INTEGER) AS percent, r.similarity
FROM range(1, 10) t(i) JOIN r ON r.pos = i * (r.n // 10)
"""

SIMILARITY_SUMMARY_BY_VARIANT_SQL = f"""
WITH s AS ({DOT_SIMILARITY_SQL})
SELECT variant, CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE isnan(similarity)) AS BIGINT) AS n_nan,
       avg(similarity) FILTER (WHERE NOT isnan(similarity)) AS mean_similarity,
       min(similarity) FILTER (WHERE NOT isnan(similarity)) AS min_similarity,
       max(similarity) FILTER (WHERE NOT isnan(similarity)) AS max_similarity
FROM s GROUP BY variant
"""

EMBEDDING_NORM_REPORT_SQL = """
WITH v AS (
  SELECT variant, modality, list_bool_or(list_transform(embedding, lambda x: isnan(x))) AS is_nan,
         sqrt(list_reduce(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)),
                          lambda a, b: a + b)) AS norm
  FROM clip_vectors)
SELECT variant, modality, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE is_nan) AS BIGINT) AS n_nan,
       CAST(count(*) FILTER (WHERE NOT is_nan AND abs(norm - 1.0) > 0.01) AS BIGINT) AS n_not_unit,
       min(norm) FILTER (WHERE NOT is_nan) AS min_norm,
       max(norm) FILTER (WHERE NOT is_nan) AS max_norm
FROM v GROUP BY variant, modality
"""

EMBEDDING_SHAPE_CHECK_SQL = """
WITH m AS (
  SELECT variant, modality, part, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(min(len(embedding)) AS INTEGER) AS min_dim, CAST(max(len(embedding)) AS INTEGER) AS max_dim,
         CAST(count(*) FILTER (WHERE list_bool_or(list_transform(embedding, lambda x: isnan(x)))) AS BIGINT)
           AS n_nan_rows,
         CAST(max(row_index) AS BIGINT) AS max_row_index
  FROM clip_vectors GROUP BY variant, modality, part),
p AS (
  SELECT variant, part,
         count(*) FILTER (WHERE modality = 'image') = 1 AND count(*) FILTER (WHERE modality = 'text') = 1
         AND min(n_rows) FILTER (WHERE modality = 'image') = min(n_rows) FILTER (WHERE modality = 'text')
         AND min(min_dim) = max(max_dim) AS matched
  FROM m GROUP BY variant, part)
SELECT m.*, p.matched FROM m JOIN p USING (variant, part)
"""
