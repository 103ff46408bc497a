"""Statistics: range counts, row counts, exact and approximate deciles.

Range counts are one aggregate over one scan, however many fields and ranges are
asked for.  Exact deciles never sort a whole series in one task: distinct values
are cut into ordered buckets, and only the buckets that hold a target are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from captionprep.config import work_root
from captionprep.functions.text import millions_label

# Range edges of the corpus profile: image side in pixels, caption length in characters.
SIZE_RANGES = [(0, 128), (128, 256), (256, 512), (512, 1024), (1024, None)]
TEXT_RANGES = [(0, 25), (25, 50), (50, 100), (100, 150), (150, None)]

RANGE_SCHEMA = "field string, lo int, hi int, n bigint"


def _in_range(value: Column, lo: int, hi: int | None) -> Column:
    """``lo <= value <= hi`` (both ends closed), or ``value >= lo`` when open."""
    if hi is None:
        return value >= F.lit(lo)
    return (value >= F.lit(lo)) & (value <= F.lit(hi))


def range_counts(
    df: DataFrame,
    fields: Mapping[str, Column | str],
    ranges: Mapping[str, Sequence[tuple[int, int | None]]],
    include_rows: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count rows in each closed range of each field, in one aggregate.

    ``fields`` maps a reported field name to its value expression; ``ranges``
    gives that field's ``(lo, hi)`` pairs, ``hi = None`` for an open last range.
    A value on an inner edge counts in both ranges; NULL and values below every
    ``lo`` count nowhere; empty ranges give 0.  With ``include_rows`` a first row
    ``('rows', NULL, NULL, count)`` carries the row count.  With ``group_by`` the
    same numbers come per group.  Output columns: group columns, field, lo, hi, n.
    """
    aggs = []
    specs = []
    if include_rows:
        aggs.append(F.count(F.lit(1)).alias("_a0"))
        specs.append(("rows", None, None))
    for name, expr in fields.items():
        value = F.col(expr) if isinstance(expr, str) else expr
        for lo, hi in ranges[name]:
            aggs.append(F.count_if(_in_range(value, lo, hi)).alias(f"_a{len(specs)}"))
            specs.append((name, lo, hi))
    group_by = list(group_by)
    wide = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.lit(lo).cast("int").alias("lo"),
                F.lit(hi).cast("int").alias("hi"),
                F.col(f"_a{i}").cast("bigint").alias("n"),
            )
            for i, (field, lo, hi) in enumerate(specs)
        ]
    )
    return wide.select(*group_by, F.inline(rows))


def with_millions_label(df: DataFrame, count_col: str = "n", label_col: str = "label") -> DataFrame:
    """Add ``label`` = whole millions of ``count_col``, e.g. '2M (2500000)'."""
    return df.withColumn(label_col, millions_label(count_col))


def count_rows_per_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows per file plus a total row whose file is NULL (a partial-aggregated rollup)."""
    return df.rollup(file_col).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, compared exactly, NULL as one value."""
    return df.select(F.col(f"`{column}`")).distinct()


PERCENTS = list(range(10, 100, 10))


def exact_deciles(
    df: DataFrame,
    value: str | Column,
    groups: Sequence[str] = (),
    value_name: str = "value",
    weight: str | None = None,
    bucket_values: int = 1_000_000,
) -> DataFrame:
    """Nine exact deciles per group by the position rule.

    For a group's ``n`` non-NULL values sorted ascending (NaN after every
    number), percent ``10 i`` takes the element at 0-based position
    ``i * (n div 10)``; for ``n < 10`` all nine are the minimum; a group with no
    values gives no rows.  NULL in a group column is a group of its own.  With
    ``weight`` a row stands for that many equal values.

    Equal values collapse to one row with their count before they move.  The
    distinct values are then cut into ordered buckets of about ``bucket_values``,
    whatever the groups' sizes.  Running totals of the buckets tell which ones hold
    the targets, and only those are ranked.
    """
    work_root(df.sparkSession)
    v = F.col(value) if isinstance(value, str) else value
    group = F.struct(F.lit(0).alias("_all"), *[F.col(g) for g in groups])  # a struct matches NULL with NULL
    counts = (
        df.select(group.alias("_g"), v.cast("double").alias("_v"), (F.col(weight) if weight else F.lit(1)).alias("_w"))
        .where(F.col("_v").isNotNull())
        .groupBy("_g", "_v").agg(F.sum("_w").alias("_c")).where("_c > 0")
        .checkpoint()
    )
    buckets = 1 + counts.count() // bucket_values
    ranged = counts.repartitionByRange(buckets, "_g", "_v").withColumn("_b", F.spark_partition_id()).checkpoint()

    ordered = Window.partitionBy("_g").orderBy("_b")
    totals = ranged.groupBy("_g", "_b").agg(F.sum("_c").alias("_n")).select(
        "_g", "_b",
        (F.sum("_n").over(ordered) - F.col("_n")).alias("_before"),
        F.sum("_n").over(ordered).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("_g")).alias("_all_n"),
    )
    targets = totals.select("*", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("_i")).withColumn(
        "_t", F.expr("_i * (_all_n div 10)")
    ).where("_before <= _t AND _t < _upto")
    wanted = targets.groupBy("_g", "_b", "_before").agg(F.collect_list(F.struct("_i", "_t")).alias("_targets"))

    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy("_g", "_b").orderBy("_v"))
    return (
        ranged.join(wanted, ["_g", "_b"]).withColumn("_last", upto)
        .select("_g", "_v", "_c", "_last", F.inline("_targets"))
        .where("_last - _c <= _t AND _t < _last")
        .select(*[F.col("_g")[g].alias(g) for g in groups], (F.col("_i") * 10).cast("int").alias("percent"),
                F.col("_v").alias(value_name))
    )


def approx_deciles(
    df: DataFrame,
    value: str | Column,
    groups: Sequence[str] = (),
    value_name: str = "value",
    value_type: str = "double",
    accuracy: int = 10_000,
    grid: int = 1_000,
    drop_nan: bool = True,
) -> DataFrame:
    """Approximate deciles by the position rule, with rank error within 1%.

    One aggregate per group: ``percentile_approx`` over a fine grid of
    fractions, then, for target position ``t = i * (n div 10)``, the grid cut
    whose nominal rank ``ceil(j n / grid) - 1`` first reaches ``t``.  The grid
    step (``n / grid``) plus the sketch error (``n / accuracy``) stays below
    ``0.01 n``, and for small ``n`` the grid hits every rank exactly.  Every
    reported value is an element of the series.
    """
    groups = list(groups)
    v = F.col(value) if isinstance(value, str) else value
    series = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull())
    if drop_nan:
        series = series.where(~F.isnan(F.col("_v").cast("double")))
    fractions = [j / grid for j in range(1, grid)]
    summary = series.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", fractions, accuracy).alias("_cuts"),
    )
    n = F.col("_n")
    rows = []
    for pct in PERCENTS:
        i = pct // 10
        t = F.lit(i) * F.floor(n / 10)
        j = F.least(F.lit(grid - 1), F.greatest(F.lit(1), F.ceil((t + 1) * grid / n)))
        rows.append(
            F.struct(
                F.lit(pct).alias("percent"),
                F.element_at("_cuts", j.cast("int")).cast(value_type).alias(value_name),
            )
        )
    return summary.select(*groups, F.inline(F.array(*rows)))


def filter_range(df: DataFrame, column: str, lo: int | float, hi: int | float | None = None) -> DataFrame:
    """Rows with ``lo <= column <= hi`` (both ends closed), or ``column >= lo`` when ``hi`` is None.

    NULL never qualifies.  The bounds are literals, so the filter reaches the
    Parquet scan as pushed predicates.
    """
    return df.where(_in_range(F.col(f"`{column}`"), lo, hi))
