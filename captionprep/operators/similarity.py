"""Pairing image and text embeddings and their similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionprep.functions.vectors import dot_product, has_nan

MATRIX = ["variant", "modality", "part"]
PAIR = ["variant", "part", "row_index"]


def matrix_shapes(vectors: DataFrame) -> DataFrame:
    """Per matrix (variant, modality, part): rows, shortest and longest vector, NaN rows, last row."""
    return vectors.groupBy(*MATRIX).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min(F.size("embedding")).cast("int").alias("min_dim"),
        F.max(F.size("embedding")).cast("int").alias("max_dim"),
        F.count_if(has_nan("embedding")).cast("bigint").alias("n_nan_rows"),
        F.max("row_index").cast("bigint").alias("max_row_index"),
    )


def shape_report(vectors: DataFrame) -> DataFrame:
    """``matrix_shapes`` plus ``matched``: the image and text matrices of the same
    variant and part have equal row counts and one common vector length."""
    shapes = matrix_shapes(vectors)
    per_pair = shapes.groupBy("variant", "part").agg(
        F.count_if(F.col("modality") == "image").alias("_ni"),
        F.count_if(F.col("modality") == "text").alias("_nt"),
        F.min(F.when(F.col("modality") == "image", F.col("n_rows"))).alias("_ri"),
        F.min(F.when(F.col("modality") == "text", F.col("n_rows"))).alias("_rt"),
        F.min("min_dim").alias("_dmin"),
        F.max("max_dim").alias("_dmax"),
    )
    ok = (
        (F.col("_ni") == 1)
        & (F.col("_nt") == 1)
        & (F.col("_ri") == F.col("_rt"))
        & (F.col("_dmin") == F.col("_dmax"))
    )
    return shapes.join(per_pair.select("variant", "part", ok.alias("matched")), ["variant", "part"], "left")


def check_pairable(vectors: DataFrame) -> None:
    """Fail when some variant and part has image and text matrices of unequal
    row counts or vector lengths.

    Only one summary row per matrix reaches the driver.
    """
    report = shape_report(vectors)
    bad = report.where(~F.col("matched")).select(*MATRIX, "n_rows", "min_dim", "max_dim").limit(10).collect()
    if bad:
        raise ValueError(f"embedding matrices cannot be paired: {[r.asDict() for r in bad]}")


def pair_embeddings(vectors: DataFrame, validate: bool = True) -> DataFrame:
    """Image row ``i`` with text row ``i`` of the same variant and part.

    An equi-join on unique keys: it shuffles both sides once by
    ``(variant, part, row_index)``, which spreads evenly.  With ``validate`` the
    matrices are checked first, so a missing or cut matrix fails instead of dropping rows.
    """
    if validate:
        check_pairable(vectors)
    img = vectors.where(F.col("modality") == "image").select(*PAIR, F.col("embedding").alias("img"))
    txt = vectors.where(F.col("modality") == "text").select(*PAIR, F.col("embedding").alias("txt"))
    return img.join(txt, PAIR, "inner")


def dot_similarity(pairs: DataFrame) -> DataFrame:
    """Raw dot product of each pair in double precision (a cosine only for unit vectors)."""
    return pairs.select(*PAIR, dot_product("img", "txt").alias("similarity"))
