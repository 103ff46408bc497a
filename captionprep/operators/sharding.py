"""Row ranges, contiguous shards, and which shards are still to do.

Rows are addressed by ``(source_file, row_index)``, captured at the scan.  A
file's shard layout needs only its row count, so shard assignment is a join of
the rows with a per-file count table.  The table is repeated for every block of a
million positions and joined on file and block, so that even a file holding a third
of the corpus spreads over many tasks when the join shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from captionprep.functions.shards import (
    build_object_name,
    contiguous_shard,
    is_exact_name,
    parse_object_name,
    shards_for_size,
)

FILE = "source_file"
POS = "row_index"
BLOCK_ROWS = 1_000_000


def slice_rows(
    df: DataFrame, source_file: str, start: int, end: int, file_col: str = FILE, pos_col: str = POS
) -> DataFrame:
    """Rows ``start <= position < end`` of one file; both bounds are pushed to the scan."""
    return df.where(
        (F.col(file_col) == F.lit(source_file))
        & (F.col(pos_col) >= F.lit(int(start)))
        & (F.col(pos_col) < F.lit(int(end)))
    )


def file_row_counts(df: DataFrame, file_col: str = FILE, pos_col: str = POS) -> DataFrame:
    """One row per file with its row count ``n_rows`` and highest position ``last_pos``."""
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.max(pos_col).cast("bigint").alias("last_pos")
    )


def file_order(df: DataFrame, file_col: str = FILE) -> DataFrame:
    """One row per file with its 0-based ``position`` in the order of the names."""
    names = df.select(file_col).distinct()
    return names.withColumn("position", F.row_number().over(Window.orderBy(file_col)) - 1)


def shard_layout(
    df: DataFrame,
    n_shards: int | None = None,
    target_rows: int | None = None,
    file_col: str = FILE,
    pos_col: str = POS,
) -> DataFrame:
    """Per file: ``n_rows``, ``last_pos`` and ``n_shards``.

    Give either a fixed ``n_shards`` per file, or ``target_rows``, which gives
    ``max(1, n div target)`` shards (so every file has at least one).
    """
    if (n_shards is None) == (target_rows is None):
        raise ValueError("give exactly one of n_shards and target_rows")
    counts = file_row_counts(df, file_col, pos_col)
    if n_shards is not None:
        if n_shards < 1:
            raise ValueError("n_shards must be at least 1")
        k = F.lit(int(n_shards)).cast("int")
    else:
        if target_rows < 1:
            raise ValueError("target_rows must be at least 1")
        k = shards_for_size("n_rows", target_rows)
    return counts.withColumn("n_shards", k)


def assign_shards(
    df: DataFrame,
    n_shards: int | None = None,
    target_rows: int | None = None,
    file_col: str = FILE,
    pos_col: str = POS,
    layout: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Label every row with ``shard_id`` and ``n_shards`` of its file's contiguous layout.

    Assign shards before any row filter: positions and counts must describe the
    whole file.  ``layout`` may be given when already computed; the columns of it named in
    ``keep`` are added too.
    """
    if layout is None:
        layout = shard_layout(df, n_shards, target_rows, file_col, pos_col)
    last_block = F.floor(F.coalesce("last_pos", F.lit(0)) / BLOCK_ROWS)
    blocks = layout.select(
        file_col, F.col("n_rows").alias("_file_rows"), "n_shards", *keep,
        F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("_block"),
    )
    block = F.floor(F.coalesce(pos_col, F.lit(0)) / BLOCK_ROWS)
    joined = df.withColumn("_block", block).join(blocks, [file_col, "_block"])
    cols = [F.col(f"`{c}`") for c in df.columns]
    return joined.select(
        *cols,
        contiguous_shard(pos_col, "_file_rows", "n_shards").alias("shard_id"),
        F.col("n_shards").cast("int").alias("n_shards"),
        *keep,
    )


def deal_out(
    df: DataFrame,
    layout: DataFrame,
    rows_per_task: int,
    min_tasks: int = 1,
    file_col: str = FILE,
    pos_col: str = POS,
) -> DataFrame:
    """Rows with ``shard_id``, dealt out in even stretches of consecutive positions.

    A row's task follows from its file's place among the files and its position, so there is
    no sampling pass over the rows, a large file spreads over many tasks, and each task holds
    a few neighbouring shards.
    """
    total = layout.agg(F.sum("n_rows")).first()[0] or 0
    tasks = max(1, int(min_tasks), -(-total // int(rows_per_task)))
    before = F.sum("n_rows").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1))
    layout = layout.withColumn("_before", F.coalesce(before, F.lit(0)))
    rows = assign_shards(df, file_col=file_col, pos_col=pos_col, layout=layout, keep=["_before"]).drop("n_shards")
    place = F.floor((F.col("_before") + F.coalesce(pos_col, F.lit(0))) * tasks / F.lit(max(1, total)))
    return rows.repartitionById(tasks, F.least(place, F.lit(tasks - 1)).cast("int")).drop("_before")


def shard_sizes(layout: DataFrame, file_col: str = FILE) -> DataFrame:
    """Every shard of a layout with its row range: source_file, shard_id, n_rows, first_row, last_row.

    Computed from the layout alone (no pass over the rows), so empty shards of
    small files appear with ``n_rows = 0`` and NULL bounds.
    """
    n = F.col("_n")
    k = F.col("n_shards").cast("bigint")
    q = F.floor(n / k).cast("bigint")
    r = n - q * k
    s = F.col("shard_id").cast("bigint")
    size = F.when(s < r, q + 1).otherwise(q)
    first = F.when(s < r, s * (q + 1)).otherwise(r * (q + 1) + (s - r) * q)
    exploded = layout.select(
        file_col,
        F.col("n_rows").alias("_n"),
        "n_shards",
        F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard_id"),
    )
    return exploded.select(
        file_col,
        F.col("shard_id").cast("int").alias("shard_id"),
        size.cast("bigint").alias("n_rows"),
        F.when(size > 0, first).cast("bigint").alias("first_row"),
        F.when(size > 0, first + size - 1).cast("bigint").alias("last_row"),
    )


def listing_manifest(listing: DataFrame, name_col: str = "object_name") -> DataFrame:
    """Parse a bucket listing into finished shards.

    Names that no shard is written under (markers, temporary objects, non-numeric shards,
    numbers with leading zeros) drop out; a name listed more than once gives one row,
    the latest by ``last_modified`` when that column exists.
    """
    source_file, shard_id = parse_object_name(name_col)
    parsed = listing.select(
        "*", source_file.alias("_file"), shard_id.alias("_shard")
    ).where(is_exact_name(name_col, "_file", "_shard"))
    extra = [c for c in listing.columns if c != name_col]
    if extra:
        latest = F.max_by(F.struct(*[F.col(c) for c in extra]), F.col(extra[-1]))
        agg = parsed.groupBy(name_col, "_file", "_shard").agg(latest.alias("_x"))
        return agg.select(
            F.col("_file").alias(FILE),
            F.col("_shard").alias("shard_id"),
            F.col(name_col),
            *[F.col(f"_x.{c}").alias(c) for c in extra],
        )
    return parsed.select(
        F.col("_file").alias(FILE), F.col("_shard").alias("shard_id"), F.col(name_col)
    ).dropDuplicates([name_col])


def done_shards(layout: DataFrame, listing: DataFrame, file_col: str = FILE) -> DataFrame:
    """Finished shards of the layout's files: exact name match, shard number in range.

    Names of other files (including names that merely contain a file name) and
    shard numbers beyond a file's count give no row.
    """
    manifest = listing_manifest(listing)
    return manifest.join(
        layout.select(file_col, "n_shards"), file_col, "inner"
    ).where((F.col("shard_id") >= 0) & (F.col("shard_id") < F.col("n_shards"))).drop("n_shards")


def pending_shards(layout: DataFrame, listing: DataFrame, file_col: str = FILE) -> DataFrame:
    """Shards of the layout not shown as finished by the listing, with their row ranges."""
    done = done_shards(layout, listing, file_col).select(file_col, "shard_id").distinct()
    return shard_sizes(layout, file_col).join(done, [file_col, "shard_id"], "left_anti")


def with_object_name(df: DataFrame, file_col: str = FILE, name_col: str = "object_name") -> DataFrame:
    """Add the output object name ``<source_file>_<shard_id>.parquet``."""
    return df.withColumn(name_col, build_object_name(file_col, "shard_id"))
