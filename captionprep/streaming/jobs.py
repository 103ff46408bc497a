"""Structured Streaming versions of the corpus jobs.

Every stream reads Parquet files as they arrive in a folder, keeps its progress
in a checkpoint folder, and writes to a sink that is exactly-once with that
checkpoint: the file sink for appended rows, and an overwrite per micro-batch
for small running aggregates.  A stream can be stopped and started again with
the same checkpoint any number of times; the result does not depend on batch
boundaries.  Runs use ``availableNow`` triggers: process what has arrived, then
stop, which suits scheduled incremental jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from captionprep.config import path_join, ship_package
from captionprep.functions.shards import is_exact_name, parse_object_name
from captionprep.functions.text import code_point_length
from captionprep.operators.corpus import attach_scores, check_mergeable, swap_columns
from captionprep.operators.stats import SIZE_RANGES, TEXT_RANGES
from captionprep.translation.backends import TranslationBackend
from captionprep.translation.udf import translation_column


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _append(df: DataFrame, output: str, checkpoint: str, partition_by: Sequence[str] = ()):
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(output)


def _overwrite_each_batch(df: DataFrame, output: str, checkpoint: str, one_file: bool = False):
    """Complete-mode aggregate written whole at every batch (idempotent on replay).

    ``one_file`` gathers the result into a single file; use it only for results
    of a fixed size, never for ones that grow with the data.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        if one_file:
            batch = batch.coalesce(1)
        batch.write.mode("overwrite").parquet(output)

    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


# --- translation --------------------------------------------------------------------------------


def translate_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    backend: TranslationBackend,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    batch_size: int = 25,
    max_length: int | None = 30,
    target_lang: str = "en",
):
    """Translate captions without language as files arrive; append rows with ENG_TEXT to ``output``."""
    ship_package(spark)
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    out = rows.withColumn(
        "ENG_TEXT", translation_column(backend, "TEXT", None, target_lang, batch_size, max_length)
    )
    return _append(out, output, checkpoint)


# --- deduplication ------------------------------------------------------------------------------


def dedup_stream(
    spark: SparkSession,
    sources: Sequence[tuple[str, StructType]],
    output: str,
    checkpoint: str,
    keys: Sequence[str] = ("URL", "TEXT"),
    max_files_per_trigger: int | None = None,
):
    """Deduplicate rows of several arriving corpora on ``keys``, first arrival wins.

    The streams are unioned by name (missing columns NULL, first source's column
    order).  The dedup state holds one entry per distinct key and lives in the
    checkpoint, so a restart keeps it; a key seen before is never emitted again.
    """
    streams = [read_stream(spark, folder, schema, max_files_per_trigger) for folder, schema in sources]
    merged = streams[0]
    for s in streams[1:]:
        check_mergeable(merged, s)
        merged = merged.unionByName(s, allowMissingColumns=True)
    return _append(merged.dropDuplicates(list(keys)), output, checkpoint)


# --- profile ----------------------------------------------------------------------------------------

PROFILE_FIELDS = [("WIDTH", SIZE_RANGES), ("HEIGHT", SIZE_RANGES), ("lenengtext", TEXT_RANGES)]


def _profile_cells(df: DataFrame) -> DataFrame:
    """One row per (row, range it falls in), plus one 'rows' cell per row."""
    values = {"WIDTH": F.col("WIDTH"), "HEIGHT": F.col("HEIGHT"), "lenengtext": code_point_length("ENG_TEXT")}
    cells = [F.struct(F.lit("rows").alias("field"), F.lit(None).cast("int").alias("lo"),
                      F.lit(None).cast("int").alias("hi"))]
    for name, ranges in PROFILE_FIELDS:
        v = values[name]
        for lo, hi in ranges:
            hit = v >= lo if hi is None else v.between(lo, hi)
            cells.append(
                F.when(hit, F.struct(F.lit(name).alias("field"), F.lit(lo).cast("int").alias("lo"),
                                     F.lit(hi).cast("int").alias("hi")))
            )
    return df.select(F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("c")).select("c.*")


def profile_spec(spark: SparkSession) -> DataFrame:
    """The 16 (field, lo, hi) rows of the corpus profile."""
    rows = [("rows", None, None)] + [(n, lo, hi) for n, ranges in PROFILE_FIELDS for lo, hi in ranges]
    return spark.createDataFrame(rows, "field string, lo int, hi int")


def profile_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    swap: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Running profile counts (width and height swapped by default) of arriving corpus rows.

    The running counts are a streaming aggregate whose state is in the
    checkpoint; every batch rewrites the small result table.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    if swap:
        rows = swap_columns(rows, "WIDTH", "HEIGHT")
    counts = _profile_cells(rows).groupBy("field", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    # At most 16 rows: one file per batch.
    return _overwrite_each_batch(counts, output, checkpoint, one_file=True)


def read_profile(spark: SparkSession, output: str) -> DataFrame:
    """The 16 profile rows from a profile stream's output, ranges never hit as 0."""
    spec = profile_spec(spark)
    try:
        counts = spark.read.parquet(output)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        counts = spark.createDataFrame([], "field string, lo int, hi int, n bigint")
    joined = spec.join(counts, [spec.field.eqNullSafe(counts.field), spec.lo.eqNullSafe(counts.lo)], "left")
    return joined.select(spec.field, spec.lo, spec.hi, F.coalesce(counts.n, F.lit(0)).cast("bigint").alias("n"))


# --- score join -------------------------------------------------------------------------------------


def attach_scores_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    scores: DataFrame,
    output: str,
    checkpoint: str,
    key: str = "hash",
    value: str = "prediction",
    max_files_per_trigger: int | None = None,
):
    """Left-join a fixed score table onto arriving corpus rows, batch by batch.

    A plain stream-static join would read and shuffle the whole score table at
    every micro-batch.  Here each micro-batch first takes its distinct non-NULL
    keys and picks the matching score rows by a semi-join, so only those go on.  The
    batch then meets them in ``attach_scores`` (NULL keys spread, hot keys salted).

    Each batch is written whole to ``<output>/batch_id=<id>``, replacing what a
    failed attempt of the same batch left, so a restart neither loses nor
    repeats rows.  Read the result with ``read_batch_output``.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    side = scores.select(key, value).where(F.col(key).isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
            joined = attach_scores(batch, side.join(keys, key, "left_semi"), key, value)
            joined.write.mode("overwrite").parquet(path_join(output, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_batch_output(spark: SparkSession, output: str) -> DataFrame:
    """All rows written by a per-batch stream, without the batch folder column."""
    return spark.read.option("basePath", output).parquet(output).drop("batch_id")


# --- shard progress -------------------------------------------------------------------------------


def shard_progress_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Latest listing time per parsed (source_file, shard_id) from an arriving bucket listing.

    Late rows (older ``last_modified``) still count: the state is a running
    maximum per shard, with no watermark dropping anything.  Names that no shard
    is written under are left out; a name listed twice is one shard.
    """
    listing = read_stream(spark, source, schema, max_files_per_trigger)
    source_file, shard_id = parse_object_name("object_name")
    parsed = listing.select(
        "object_name", source_file.alias("source_file"), shard_id.alias("shard_id"), "last_modified"
    ).where(is_exact_name("object_name", "source_file", "shard_id"))
    latest = parsed.groupBy("source_file", "shard_id").agg(F.max("last_modified").alias("last_modified"))
    return _overwrite_each_batch(latest, output, checkpoint)


def read_shard_progress(spark: SparkSession, output: str, layout: DataFrame) -> DataFrame:
    """Per file of ``layout``: shards, finished shards and the latest finish time."""
    try:
        latest = spark.read.parquet(output)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        latest = spark.createDataFrame([], "source_file string, shard_id int, last_modified timestamp")
    done = latest.join(layout.select("source_file", "n_shards"), "source_file").where(
        (F.col("shard_id") >= 0) & (F.col("shard_id") < F.col("n_shards"))
    )
    per_file = done.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("int").alias("done_shards"), F.max("last_modified").alias("last_done")
    )
    return layout.join(per_file, "source_file", "left").select(
        "source_file",
        F.col("n_shards").cast("int").alias("n_shards"),
        F.coalesce("done_shards", F.lit(0)).cast("int").alias("done_shards"),
        "last_done",
    )
