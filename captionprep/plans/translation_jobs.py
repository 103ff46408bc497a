"""Translation jobs: by language, one shard, a row range, and resumable without language.

Rows are addressed by ``(source_file, row_index)``.  Shards are assigned on the
whole file before any filter.  Rows to translate are filtered first, so the
translation UDF runs once per row and only where needed.  Outputs are written
per shard with dynamic partition overwrite, so a retried shard is replaced
whole, never duplicated.
"""

from __future__ import annotations

import datetime as dt
import importlib.util
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionprep.config import fresh_dir, path_join, ship_package, work_root
from captionprep.functions.shards import parse_object_name
from captionprep.operators.languages import split_supported, supported_codes, with_supported_flag
from captionprep.operators.sharding import (
    assign_shards,
    deal_out,
    done_shards,
    pending_shards as _pending_shards,
    shard_layout,
    shard_sizes,
    slice_rows,
    with_object_name,
)
from captionprep.sources.objects import write_objects
from captionprep.sources.parquet import read_table
from captionprep.sources.sinks import write_once, write_partitions
from captionprep.translation.backends import LexiconBackend, M2M100Backend, TranslationBackend
from captionprep.translation.captions import translate_captions
from captionprep.translation.udf import ROWS_PER_TASK, spread_rows, translation_column

# Shard layouts of the two translation jobs: 360 per file with a language, 50,000-row
# shards without one.  Model batches: 10 rows with a language, 25 without; output
# capped at 30 tokens (pieces, for the lexicon) without a language.
SHARDS_PER_FILE = 360
TARGET_SHARD_ROWS = 50_000
BATCH_WITH_LANGUAGE = 10
BATCH_WITHOUT_LANGUAGE = 25
MAX_LENGTH_WITHOUT_LANGUAGE = 30


def lexicon_backend(spark: SparkSession, tables_dir: str) -> LexiconBackend:
    """The lexicon stand-in translator."""
    return LexiconBackend.from_table(read_table(spark, tables_dir, "lexicon"))


# Position key of a caption row: unique, so ranges of it are even.
POSITION = ("source_file", "row_index")


def _first_file(captions: DataFrame) -> str:
    return captions.agg(F.min("source_file")).first()[0]


# --- building blocks ------------------------------------------------------------------------


def translate_by_language(
    captions: DataFrame,
    languages: DataFrame,
    backend: TranslationBackend,
    n_shards: int = SHARDS_PER_FILE,
    target_lang: str = "en",
    batch_size: int = BATCH_WITH_LANGUAGE,
    rows_per_task: int = ROWS_PER_TASK,
    keep_target: bool = False,
) -> DataFrame:
    """Supported rows with ``shard_id`` and ``ENG_TEXT``; unsupported and NULL languages drop out.

    A shard is 1/``n_shards`` of its file, so its size grows with the file; rows
    are therefore dealt out in even stretches of consecutive positions before
    translation (``deal_out``) instead of being grouped by shard.  The stretches are even
    however the rows spread over files, and each covers a few consecutive shards, so the
    write gets few files per shard.  The input is read twice: for its row counts, and for
    its rows.  With ``keep_target`` rows in the target language keep their text.
    """
    spark = captions.sparkSession
    work_root(spark)
    layout = shard_layout(captions, n_shards=n_shards).checkpoint(eager=True)
    kept, _ = split_supported(captions, languages)
    ship_package(spark)
    kept = deal_out(kept, layout, rows_per_task, spark.sparkContext.defaultParallelism)
    is_target = F.lit(keep_target) & (F.col("LANGUAGE") == F.lit(target_lang))
    translated = translation_column(backend, F.when(~is_target, F.col("TEXT")), "LANGUAGE", target_lang, batch_size)
    return kept.withColumn("ENG_TEXT", F.when(is_target, F.col("TEXT")).otherwise(translated))


def translate_keep_unsupported(
    captions: DataFrame,
    languages: DataFrame,
    backend: TranslationBackend,
    target_lang: str = "en",
    batch_size: int = BATCH_WITH_LANGUAGE,
) -> DataFrame:
    """Every row, with ``translated`` (language supported) and ``ENG_TEXT`` (NULL if not translated).

    Rows that are not translated pass NULL text to the UDF, which skips them
    without a backend call.
    """
    flagged = spread_rows(with_supported_flag(captions, languages, flag="translated"))
    ship_package(captions.sparkSession)
    text = F.when(F.col("translated"), F.col("TEXT"))
    return flagged.withColumn(
        "ENG_TEXT", translation_column(backend, text, "LANGUAGE", target_lang, batch_size)
    )


def translate_without_language(
    captions: DataFrame,
    backend: TranslationBackend,
    target_lang: str = "en",
    batch_size: int = BATCH_WITHOUT_LANGUAGE,
    max_length: int | None = MAX_LENGTH_WITHOUT_LANGUAGE,
    position_keys: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Every row with ``ENG_TEXT`` translated with no source language set.

    Rows are spread over one task per 50,000 (ranges of ``position_keys`` when
    given, else round-robin); ``n_rows`` saves counting them.
    """
    ship_package(captions.sparkSession)
    captions = spread_rows(captions, n_rows, keys=position_keys)
    return captions.withColumn(
        "ENG_TEXT", translation_column(backend, "TEXT", None, target_lang, batch_size, max_length)
    )


def _read_back(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


# --- sharding and listing queries -------------------------------------------------------------


def assign_shards_by_count(spark: SparkSession, tables_dir: str, k: int = SHARDS_PER_FILE) -> DataFrame:
    """Each caption row's shard among ``k`` contiguous shards of its file."""
    captions = read_table(spark, tables_dir, "multi_captions").select("SAMPLE_ID", "source_file", "row_index")
    return assign_shards(captions, n_shards=k)


def assign_shards_by_size(
    spark: SparkSession, tables_dir: str, target_rows: int = TARGET_SHARD_ROWS
) -> DataFrame:
    """Each no-language caption row's shard, ``max(1, n div target)`` shards per file."""
    captions = read_table(spark, tables_dir, "nolang_captions").select("SAMPLE_ID", "source_file", "row_index")
    return assign_shards(captions, target_rows=target_rows)


def slice_file_rows(
    spark: SparkSession, tables_dir: str, source_file: str | None = None, start: int = 100, end: int = 200
) -> DataFrame:
    """Rows ``start`` to ``end`` (excluded) of one caption file; default the first file by name."""
    captions = read_table(spark, tables_dir, "multi_captions")
    source_file = source_file or _first_file(captions)
    return slice_rows(captions, source_file, start, end)


def shard_object_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct listed object name split into file and shard number, NULL when it does not parse."""
    names = read_table(spark, tables_dir, "finished_shards").select("object_name").distinct()
    source_file, shard_id = parse_object_name("object_name")
    return names.select("object_name", source_file.alias("source_file"), shard_id.alias("shard_id"))


def shard_listing_manifest(
    spark: SparkSession, tables_dir: str, target_rows: int = TARGET_SHARD_ROWS
) -> DataFrame:
    """Finished shards of the current no-language files, with size and time of their object."""
    layout = shard_layout(read_table(spark, tables_dir, "nolang_captions"), target_rows=target_rows)
    listing = read_table(spark, tables_dir, "finished_shards")
    return done_shards(layout, listing).select("source_file", "shard_id", "size_bytes", "last_modified")


def pending_shards(spark: SparkSession, tables_dir: str, target_rows: int = TARGET_SHARD_ROWS) -> DataFrame:
    """Shards of the no-language files that the listing does not show as finished."""
    layout = shard_layout(read_table(spark, tables_dir, "nolang_captions"), target_rows=target_rows)
    return _pending_shards(layout, read_table(spark, tables_dir, "finished_shards"))


def translation_backlog_by_file(
    spark: SparkSession, tables_dir: str, target_rows: int = TARGET_SHARD_ROWS
) -> DataFrame:
    """Per no-language file: rows, shards, finished and pending shards, and pending rows."""
    layout = shard_layout(read_table(spark, tables_dir, "nolang_captions"), target_rows=target_rows)
    done = done_shards(layout, read_table(spark, tables_dir, "finished_shards")).select(
        "source_file", "shard_id"
    ).distinct().withColumn("_done", F.lit(1))
    shards = shard_sizes(layout).join(done, ["source_file", "shard_id"], "left")
    per_file = shards.groupBy("source_file").agg(
        F.count_if(F.col("_done") == 1).cast("int").alias("done_shards"),
        F.sum(F.when(F.col("_done").isNull(), F.col("n_rows")).otherwise(0)).cast("bigint").alias("pending_rows"),
    )
    return layout.join(per_file, "source_file").select(
        "source_file",
        "n_rows",
        "n_shards",
        "done_shards",
        (F.col("n_shards") - F.col("done_shards")).cast("int").alias("pending_shards"),
        "pending_rows",
    )


# --- translation queries -------------------------------------------------------------------------


def keep_supported_languages(
    spark: SparkSession, tables_dir: str, rejected_output: str | None = None
) -> DataFrame:
    """Captions whose LANGUAGE the model accepts; all others are written to ``rejected_output``."""
    kept, rejected = split_supported(
        read_table(spark, tables_dir, "multi_captions"), read_table(spark, tables_dir, "model_languages")
    )
    write_once(rejected, rejected_output or fresh_dir(spark, "rejected-captions"))
    return kept


def translate_rows_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every caption with ``translated`` and its lexicon translation (NULL when not translated)."""
    captions = read_table(spark, tables_dir, "multi_captions").select("SAMPLE_ID", "LANGUAGE", "TEXT")
    out = translate_keep_unsupported(
        captions, read_table(spark, tables_dir, "model_languages"), lexicon_backend(spark, tables_dir)
    )
    return out.select("SAMPLE_ID", "LANGUAGE", "TEXT", "ENG_TEXT", "translated")


def translate_nolang_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every no-language caption translated by the lexicon with no source language, 30 pieces at most."""
    captions = read_table(spark, tables_dir, "nolang_captions").select("SAMPLE_ID", "TEXT")
    return translate_without_language(captions, lexicon_backend(spark, tables_dir))


def translate_by_language_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    backend: TranslationBackend | None = None,
    n_shards: int = SHARDS_PER_FILE,
    target_lang: str = "en",
) -> DataFrame:
    """Translate all supported captions, writing one partition per (source_file, shard_id).

    A rerun replaces exactly the partitions it writes.  A failing translation
    task fails the job.
    """
    output = output or fresh_dir(spark, "translated")
    captions = read_table(spark, tables_dir, "multi_captions")
    languages = read_table(spark, tables_dir, "model_languages")
    backend = backend or lexicon_backend(spark, tables_dir)
    result = translate_by_language(captions, languages, backend, n_shards, target_lang)
    write_partitions(result, output, ["source_file", "shard_id"], cluster=False)
    return _read_back(spark, output, result.schema, result.columns)


def translate_one_shard(
    captions: DataFrame,
    languages: DataFrame,
    backend: TranslationBackend,
    source_file: str,
    shard: int,
    n_shards: int = SHARDS_PER_FILE,
    target_lang: str = "en",
) -> DataFrame:
    """Supported rows of shard ``shard`` of ``n_shards`` of one file, translated.

    The file filter reaches the scan, so other files are not read; the layout is
    computed from that file's full row count before any other filter.
    """
    if not 0 <= shard < n_shards:
        raise ValueError(f"shard {shard} is outside 0..{n_shards - 1}")
    one_file = captions.where(F.col("source_file") == F.lit(source_file))
    work_root(captions.sparkSession)
    layout = shard_layout(one_file, n_shards=n_shards).checkpoint(eager=True)
    file_rows = layout.agg(F.sum("n_rows")).first()[0] or 0
    sharded = assign_shards(one_file, layout=layout).drop("n_shards")
    kept, _ = split_supported(sharded.where(F.col("shard_id") == F.lit(shard)), languages)
    ship_package(captions.sparkSession)
    # A shard holds at most ceil(n / k) rows: one range per ROWS_PER_TASK of them.
    kept = spread_rows(kept, -(-file_rows // n_shards), keys=POSITION, min_tasks=1)
    return kept.withColumn(
        "ENG_TEXT", translation_column(backend, "TEXT", "LANGUAGE", target_lang, BATCH_WITH_LANGUAGE)
    )


def translate_one_shard_job(
    spark: SparkSession,
    tables_dir: str,
    source_file: str | None = None,
    shard: int = 0,
    output: str | None = None,
    backend: TranslationBackend | None = None,
    target_lang: str = "en",
) -> DataFrame:
    """Translate one claimed shard and write it as ``<output>/<source_file>_<shard>.parquet``."""
    output = output or fresh_dir(spark, "shard")
    captions = read_table(spark, tables_dir, "multi_captions")
    source_file = source_file or _first_file(captions)
    backend = backend or lexicon_backend(spark, tables_dir)
    result = translate_one_shard(
        captions, read_table(spark, tables_dir, "model_languages"), backend, source_file, shard,
        target_lang=target_lang,
    )
    target = path_join(output, f"{source_file}_{shard}.parquet")
    result.write.mode("errorifexists").parquet(target)
    return spark.read.schema(result.schema).parquet(target)


def translate_row_range(
    captions: DataFrame,
    languages: DataFrame,
    backend: TranslationBackend,
    source_file: str,
    start: int,
    end: int,
    target_lang: str = "en",
) -> DataFrame:
    """Supported rows ``start <= row_index < end`` of one file, with ``ENG_TEXT``."""
    rows = slice_rows(captions, source_file, start, end)
    kept, _ = split_supported(rows, languages)
    ship_package(captions.sparkSession)
    kept = spread_rows(kept, rows.count(), keys=POSITION, min_tasks=1)
    return kept.withColumn(
        "ENG_TEXT", translation_column(backend, "TEXT", "LANGUAGE", target_lang, BATCH_WITH_LANGUAGE)
    )


def translate_row_range_job(
    spark: SparkSession,
    tables_dir: str,
    source_file: str | None = None,
    start: int = 100,
    end: int = 200,
    output: str | None = None,
) -> DataFrame:
    """Translate rows ``start`` to ``end`` of one file of the caption table and write them."""
    from captionprep.plans.cli import run_row_range

    captions_path = path_join(tables_dir, "multi_captions.parquet")
    source_file = source_file or _first_file(read_table(spark, tables_dir, "multi_captions"))
    output = output or fresh_dir(spark, "row-range")
    run_row_range(
        spark,
        dataset=captions_path,
        source_file=source_file,
        start=start,
        end=end,
        output=output,
        languages=path_join(tables_dir, "model_languages.parquet"),
        lexicon=path_join(tables_dir, "lexicon.parquet"),
    )
    return spark.read.parquet(output)


# --- translation with the neural model ----------------------------------------------------------

# The many-to-many translation model (1.2B parameters); a local checkpoint path works too.
DEFAULT_MODEL = "facebook/m2m100_1.2B"


def model_backend_available() -> bool:
    """True when the neural backend's libraries (torch, transformers) can be imported."""
    return all(importlib.util.find_spec(m) is not None for m in ("torch", "transformers"))


def translate_with_model(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = DEFAULT_MODEL,
    loader=None,
) -> DataFrame:
    """Captions of the model's languages translated from their own language by the neural model.

    Single-language model batches of 10, half precision on a GPU; rows of other
    or NULL languages are left out.  The model loads once per Python worker.
    ``loader`` replaces the default ``(tokenizer, model)`` loader.
    """
    captions = read_table(spark, tables_dir, "multi_captions")
    languages = read_table(spark, tables_dir, "model_languages")
    codes = [r[0] for r in supported_codes(languages).collect()]
    backend = M2M100Backend(model_name, languages=codes, loader=loader)
    return translate_captions(captions, languages, backend, batch_size=BATCH_WITH_LANGUAGE)


def translate_nolang_with_model(
    spark: SparkSession,
    tables_dir: str,
    model_name: str = DEFAULT_MODEL,
    loader=None,
) -> DataFrame:
    """Captions without a language translated by the neural model, batches of 25, 30 output tokens at most."""
    captions = read_table(spark, tables_dir, "nolang_captions")
    backend = M2M100Backend(model_name, loader=loader)
    return translate_without_language(captions, backend)


# --- resumable translation without language -------------------------------------------------------

MANIFEST_ROWS_PER_FILE = 1_000_000

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


class ResumableTranslation:
    """Translate the pending shards of caption files without language, in rounds.

    Layout under ``output``:

    * ``shards/<file>_<shard>.parquet`` -- one file per shard.
    * ``_manifest/`` -- one row per shard whose data has committed.

    A shard is done when the external listing or the manifest names it exactly.
    A round takes up to ``max_shards`` pending shards (all when None), writes
    them one object each, and only then appends them to the manifest.  A stop at
    any point leaves at worst objects without a manifest row; they count as not
    done and are replaced by the next run.  The manifest records the shard target size,
    and a run with another size is refused.
    """

    def __init__(
        self,
        spark: SparkSession,
        captions: DataFrame,
        listing: DataFrame,
        backend: TranslationBackend,
        output: str,
        target_rows: int = TARGET_SHARD_ROWS,
        batch_size: int = BATCH_WITHOUT_LANGUAGE,
        max_length: int | None = MAX_LENGTH_WITHOUT_LANGUAGE,
        target_lang: str = "en",
    ):
        self.spark = spark
        self.captions = captions
        self.listing = listing.select("object_name")
        self.backend = backend
        self.output = output
        self.shards_dir = path_join(output, "shards")
        self.manifest_dir = path_join(output, "_manifest")
        self.target_rows = int(target_rows)
        self.batch_size = batch_size
        self.max_length = max_length
        self.target_lang = target_lang
        work_root(spark)
        self.layout = shard_layout(captions, target_rows=target_rows).checkpoint(eager=True)
        self.schema = T.StructType([
            *captions.schema.fields,
            T.StructField("shard_id", T.IntegerType()),
            T.StructField("object_name", T.StringType()),
            T.StructField("ENG_TEXT", T.StringType()),
        ])

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_dir)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def _check_target(self, manifest: DataFrame) -> None:
        other = manifest.where(F.col("target_rows") != F.lit(self.target_rows)).limit(1).collect()
        if other:
            raise ValueError(
                f"{self.output} was written with shards of {other[0]['target_rows']} rows, "
                f"not {self.target_rows}"
            )

    def pending(self) -> DataFrame:
        manifest = self.manifest()
        self._check_target(manifest)
        finished = self.listing.unionByName(manifest.select("object_name"))
        return with_object_name(_pending_shards(self.layout, finished))

    def run_round(self, round_no: int, max_shards: int | None = None) -> int:
        """Translate one round; returns the number of shards written.

        Shards are taken in order of file and position, so the scan reads only the
        files and row groups between the round's first and last row.
        """
        pending = self.pending()
        if max_shards is not None:
            chosen = pending.orderBy("source_file", "shard_id").limit(int(max_shards))
        else:
            chosen = pending
        chosen = chosen.checkpoint(eager=True)
        n = chosen.count()
        if n == 0:
            return 0
        total, first, last = chosen.agg(
            F.sum("n_rows"),
            F.min(F.struct("source_file", "first_row")),
            F.max(F.struct("source_file", "last_row")),
        ).first()
        file, pos = F.col("source_file"), F.col("row_index")
        between = self.captions.where(
            (file >= first.source_file) & (file <= last.source_file)
            & ((file > first.source_file) | (pos >= first.first_row))
            & ((file < last.source_file) | (pos <= last.last_row))
        )
        rows = assign_shards(between, layout=self.layout).drop("n_shards").join(
            chosen.select("source_file", "shard_id", "object_name"), ["source_file", "shard_id"]
        )
        translated = translate_without_language(
            rows, self.backend, self.target_lang, self.batch_size, self.max_length, n_rows=total
        )
        write_objects(translated.select(*self.schema.names), self.shards_dir)
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = chosen.select(
            "object_name",
            "source_file",
            "shard_id",
            "n_rows",
            F.lit(self.target_rows).cast("bigint").alias("target_rows"),
            F.lit(round_no).cast("int").alias("round"),
            F.lit(stamp).cast("timestamp").alias("written_at"),
        )
        # One manifest file per million shards: small rounds write one file, and no
        # task holds more than a million entries.
        entries.coalesce(-(-n // MANIFEST_ROWS_PER_FILE)).write.mode("append").parquet(self.manifest_dir)
        return n

    def run(self, max_shards_per_round: int | None = None, max_rounds: int | None = None) -> int:
        """Rounds until nothing is pending (or ``max_rounds``); returns the rounds that wrote."""
        done_rounds = self.manifest().agg(F.max("round")).first()[0] or 0
        rounds = 0
        while max_rounds is None or rounds < max_rounds:
            wrote = self.run_round(done_rounds + rounds + 1, max_shards_per_round)
            if wrote == 0:
                break
            rounds += 1
            if max_shards_per_round is None:
                break
        return rounds

    def written_rows(self, columns: list[str]) -> DataFrame:
        """All rows of the shard objects written so far (by manifest or not)."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.shards_dir)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            # Every shard was finished before the first round, so there is no folder yet.
            rows = self.spark.createDataFrame([], self.schema)
        return rows.select(*columns)

    def committed_rows(self, columns: list[str]) -> DataFrame:
        """Rows of the shard objects the manifest names: the finished output."""
        rows = self.written_rows(list(dict.fromkeys([*columns, "object_name"])))
        names = self.manifest().select("object_name").distinct()
        return rows.join(names, "object_name", "left_semi").select(*columns)


RESUMABLE_COLUMNS = [
    "SAMPLE_ID", "source_file", "row_index", "URL", "TEXT", "WIDTH", "HEIGHT", "similarity", "NSFW",
    "hash", "shard_id", "object_name", "ENG_TEXT",
]


def resumable_job(spark: SparkSession, tables_dir: str, output: str, **kwargs) -> ResumableTranslation:
    """The resumable translation of the no-language captions, against the bucket listing."""
    return ResumableTranslation(
        spark,
        read_table(spark, tables_dir, "nolang_captions"),
        read_table(spark, tables_dir, "finished_shards"),
        lexicon_backend(spark, tables_dir),
        output,
        **kwargs,
    )


def translate_nolang_resumable_job(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Translate every shard not listed as done, one object per shard, and return the rows written."""
    output = output or fresh_dir(spark, "nolang")
    job = resumable_job(spark, tables_dir, output)
    job.run()
    return job.committed_rows(RESUMABLE_COLUMNS)


def translate_until_complete(
    spark: SparkSession, tables_dir: str, max_shards: int = 1, output: str | None = None
) -> DataFrame:
    """Rounds of at most ``max_shards`` shards until none is pending; which round wrote each shard."""
    output = output or fresh_dir(spark, "rounds")
    job = resumable_job(spark, tables_dir, output)
    job.run(max_shards_per_round=max_shards)
    return job.manifest().select(
        "source_file", "shard_id", "n_rows", F.col("round").cast("int").alias("round")
    )


# --- SQL statements of the same results ------------------------------------------------------

_SHARD_EXPR = """CAST(CASE WHEN row_index < (n % k) * (n // k + 1) THEN row_index // (n // k + 1)
     ELSE (n % k) + (row_index - (n % k) * (n // k + 1)) // (n // k) END AS INTEGER)"""

ASSIGN_SHARDS_BY_COUNT_SQL = f"""
WITH f AS (SELECT source_file, count(*) AS n, 360 AS k FROM multi_captions GROUP BY source_file)
SELECT c.SAMPLE_ID, c.source_file, c.row_index, {_SHARD_EXPR} AS shard_id, CAST(k AS INTEGER) AS n_shards
FROM multi_captions c JOIN f USING (source_file)
"""

_NOLANG_LAYOUT = """
f AS (SELECT source_file, count(*) AS n, greatest(1, count(*) // 50000) AS k
      FROM nolang_captions GROUP BY source_file)"""

ASSIGN_SHARDS_BY_SIZE_SQL = f"""
WITH {_NOLANG_LAYOUT}
SELECT c.SAMPLE_ID, c.source_file, c.row_index, {_SHARD_EXPR} AS shard_id, CAST(k AS INTEGER) AS n_shards
FROM nolang_captions c JOIN f USING (source_file)
"""

_DONE = f"""
WITH {_NOLANG_LAYOUT},
s AS (SELECT c.source_file, {_SHARD_EXPR} AS shard_id, c.row_index
      FROM nolang_captions c JOIN f USING (source_file)),
d AS (SELECT DISTINCT s.source_file, s.shard_id FROM (SELECT DISTINCT source_file, shard_id FROM s) s
      JOIN finished_shards l ON l.object_name = s.source_file || '_' || CAST(s.shard_id AS VARCHAR) || '.parquet')
"""

PENDING_SHARDS_SQL = f"""
{_DONE}
SELECT s.source_file, s.shard_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(min(row_index) AS BIGINT) AS first_row, CAST(max(row_index) AS BIGINT) AS last_row
FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.source_file = s.source_file AND d.shard_id = s.shard_id)
GROUP BY s.source_file, s.shard_id
"""

TRANSLATION_BACKLOG_BY_FILE_SQL = f"""
{_DONE},
per AS (SELECT source_file, shard_id, count(*) AS rows FROM s GROUP BY source_file, shard_id)
SELECT f.source_file, CAST(f.n AS BIGINT) AS n_rows, CAST(f.k AS INTEGER) AS n_shards,
       CAST(count(d.shard_id) AS INTEGER) AS done_shards,
       CAST(f.k - count(d.shard_id) AS INTEGER) AS pending_shards,
       CAST(coalesce(sum(per.rows) FILTER (WHERE d.shard_id IS NULL), 0) AS BIGINT) AS pending_rows
FROM f JOIN per USING (source_file)
LEFT JOIN d ON d.source_file = per.source_file AND d.shard_id = per.shard_id
GROUP BY f.source_file, f.n, f.k
"""

SHARD_LISTING_MANIFEST_SQL = f"""
WITH {_NOLANG_LAYOUT},
l AS (SELECT DISTINCT object_name, size_bytes, last_modified FROM finished_shards)
SELECT f.source_file, CAST(g.i AS INTEGER) AS shard_id, l.size_bytes, l.last_modified
FROM f, range(0, f.k) g(i)
JOIN l ON l.object_name = f.source_file || '_' || CAST(g.i AS VARCHAR) || '.parquet'
"""

SHARD_OBJECT_NAMES_SQL = """
SELECT object_name,
       CASE WHEN TRY_CAST(regexp_extract(object_name, '^(.*)_([0-9]+)\\.parquet$', 2) AS INTEGER) IS NOT NULL
            THEN regexp_extract(object_name, '^(.*)_([0-9]+)\\.parquet$', 1) END AS source_file,
       TRY_CAST(regexp_extract(object_name, '^(.*)_([0-9]+)\\.parquet$', 2) AS INTEGER) AS shard_id
FROM (SELECT DISTINCT object_name FROM finished_shards) t
"""

SLICE_FILE_ROWS_SQL = """
SELECT * FROM multi_captions
WHERE source_file = (SELECT min(source_file) FROM multi_captions) AND row_index >= 100 AND row_index < 200
"""

KEEP_SUPPORTED_LANGUAGES_SQL = """
SELECT * FROM multi_captions c WHERE EXISTS (SELECT 1 FROM model_languages m WHERE m.lang_code = c.LANGUAGE)
"""


def lexicon_sql(rows: str, with_language: bool, max_pieces: int | None) -> str:
    """SQL giving (SAMPLE_ID, ENG_TEXT) for the rows of ``rows`` (with SAMPLE_ID, TEXT[, LANGUAGE]).

    TEXT is split at every single space; each piece equal to a lexicon word (of
    the row's language, or of the smallest language code without one) becomes
    its English; the pieces are joined again in order.
    """
    if with_language:
        lex = "SELECT DISTINCT lang_code, word, english FROM lexicon"
        on = "l.lang_code = p.LANGUAGE AND l.word = p.w"
        lang = "LANGUAGE, "
    else:
        lex = "SELECT word, arg_min(english, lang_code) AS english FROM lexicon GROUP BY word"
        on = "l.word = p.w"
        lang = ""
    cap = f"WHERE p.i <= {max_pieces}" if max_pieces is not None else ""
    return f"""
  SELECT p.SAMPLE_ID, string_agg(coalesce(l.english, p.w), ' ' ORDER BY p.i) AS ENG_TEXT
  FROM (SELECT SAMPLE_ID, {lang}unnest(string_split(TEXT, ' ')) AS w,
               unnest(range(1, len(string_split(TEXT, ' ')) + 1)) AS i
        FROM ({rows}) r WHERE TEXT IS NOT NULL) p
  LEFT JOIN ({lex}) l ON {on}
  {cap}
  GROUP BY p.SAMPLE_ID"""


_SUPPORTED = "EXISTS (SELECT 1 FROM model_languages m WHERE m.lang_code = c.LANGUAGE)"
_CAPTIONS = "c.SAMPLE_ID, c.source_file, c.row_index, c.URL, c.TEXT, c.LANGUAGE, c.WIDTH, c.HEIGHT, c.similarity, c.NSFW, c.hash"
_NOLANG = "c.SAMPLE_ID, c.source_file, c.row_index, c.URL, c.TEXT, c.WIDTH, c.HEIGHT, c.similarity, c.NSFW, c.hash"

TRANSLATE_ROWS_LEXICON_SQL = f"""
SELECT c.SAMPLE_ID, c.LANGUAGE, c.TEXT, CASE WHEN {_SUPPORTED} THEN t.ENG_TEXT END AS ENG_TEXT,
       {_SUPPORTED} AS translated
FROM multi_captions c
LEFT JOIN ({lexicon_sql("SELECT SAMPLE_ID, TEXT, LANGUAGE FROM multi_captions", True, None)}) t
  USING (SAMPLE_ID)
"""

TRANSLATE_NOLANG_LEXICON_SQL = f"""
SELECT c.SAMPLE_ID, c.TEXT, t.ENG_TEXT
FROM nolang_captions c
LEFT JOIN ({lexicon_sql("SELECT SAMPLE_ID, TEXT FROM nolang_captions", False, 30)}) t USING (SAMPLE_ID)
"""

_BY_LANGUAGE = f"""
WITH f AS (SELECT source_file, count(*) AS n, 360 AS k FROM multi_captions GROUP BY source_file),
s AS (SELECT c.*, {_SHARD_EXPR} AS shard_id FROM multi_captions c JOIN f USING (source_file)),
t AS ({lexicon_sql("SELECT SAMPLE_ID, TEXT, LANGUAGE FROM multi_captions", True, None)})
SELECT {_CAPTIONS}, c.shard_id, t.ENG_TEXT
FROM s c LEFT JOIN t USING (SAMPLE_ID)
WHERE {_SUPPORTED}"""

TRANSLATE_BY_LANGUAGE_JOB_SQL = _BY_LANGUAGE

TRANSLATE_ONE_SHARD_JOB_SQL = (
    _BY_LANGUAGE + " AND c.source_file = (SELECT min(source_file) FROM multi_captions) AND c.shard_id = 0"
)

TRANSLATE_ROW_RANGE_JOB_SQL = f"""
SELECT {_CAPTIONS}, t.ENG_TEXT
FROM multi_captions c
LEFT JOIN ({lexicon_sql("SELECT SAMPLE_ID, TEXT, LANGUAGE FROM multi_captions", True, None)}) t
  USING (SAMPLE_ID)
WHERE {_SUPPORTED} AND c.source_file = (SELECT min(source_file) FROM multi_captions)
  AND c.row_index >= 100 AND c.row_index < 200
"""

TRANSLATE_NOLANG_RESUMABLE_JOB_SQL = f"""
{_DONE}
SELECT {_NOLANG}, s.shard_id,
       c.source_file || '_' || CAST(s.shard_id AS VARCHAR) || '.parquet' AS object_name, t.ENG_TEXT
FROM nolang_captions c
JOIN s ON s.source_file = c.source_file AND s.row_index = c.row_index
LEFT JOIN ({lexicon_sql("SELECT SAMPLE_ID, TEXT FROM nolang_captions", False, 30)}) t USING (SAMPLE_ID)
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.source_file = s.source_file AND d.shard_id = s.shard_id)
"""
