"""Global row positions in a given order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from captionprep.config import fresh_dir


def with_positions(df: DataFrame, order: Sequence, position: str = "position") -> DataFrame:
    """Add each row's 0-based place in the order of the unique key ``order``.

    Rows are cut into even ranges of the key, whatever value a third of them may share in its
    first columns, and written to the session's shared work folder with their place in the
    range.  The ranges' row counts, one number for each task, give the places before them.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "positions")
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder)
    # The upper bits of a place number the range, the lower 33 count its rows.
    ranged = F.shiftright("_place", 33)
    sizes = placed.groupBy(ranged.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_range", ranged).join(F.broadcast(sizes), "_range").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_before") + inside).alias(position))
