"""Reuse of earlier translations: a translation memory, and repair of failed translations."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionprep.config import ship_package
from captionprep.functions.text import translation_failures
from captionprep.operators.languages import split_supported, with_supported_flag
from captionprep.operators.lookup import look_up
from captionprep.sources.sinks import write_once
from captionprep.translation.backends import TranslationBackend
from captionprep.translation.udf import spread_rows, translation_column

PAIR = ["LANGUAGE", "TEXT"]


def has_failed():
    """True for a row whose TEXT has a missing, empty, unchanged or degenerate translation."""
    return F.col("TEXT").isNotNull() & reduce(or_, translation_failures().values())


def translation_memory(corpus: DataFrame) -> DataFrame:
    """One sound translation per LANGUAGE and TEXT of a corpus, of several the first in code-point order."""
    sound = corpus.where(F.col("TEXT").isNotNull() & F.col("ENG_TEXT").isNotNull() & ~has_failed())
    return sound.groupBy(*PAIR).agg(F.min("ENG_TEXT").alias("ENG_TEXT"))


def translate_new(
    captions: DataFrame,
    languages: DataFrame,
    memory: DataFrame,
    backend: TranslationBackend,
    dictionary_path: str,
    target_lang: str = "en",
    batch_size: int = 10,
) -> DataFrame:
    """Captions of supported languages with ``ENG_TEXT`` and whether it was ``reused``.

    The captions are reduced to their different (LANGUAGE, TEXT) pairs.  Those that the memory
    holds are taken from it; every other one goes through the model once, however many captions
    carry it.  The pairs with their translations are written to the new folder
    ``dictionary_path``, so that a lost executor does not call the model again, and joined back;
    a caption text that many rows share is spread over many tasks.  NULL text gives NULL.
    """
    spark = captions.sparkSession
    kept, _ = split_supported(captions, languages)
    pairs = kept.where(F.col("TEXT").isNotNull()).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_captions"))
    known = pairs.join(memory, PAIR, "left")
    ship_package(spark)
    found = known.where(F.col("ENG_TEXT").isNotNull()).withColumn("reused", F.lit(True))
    translated = translation_column(backend, "TEXT", "LANGUAGE", target_lang, batch_size)
    new = spread_rows(known.where(F.col("ENG_TEXT").isNull())).withColumn("ENG_TEXT", translated)
    write_once(found.unionByName(new.withColumn("reused", F.lit(False))), dictionary_path)
    return look_up(kept, spark.read.parquet(dictionary_path), PAIR, "n_captions").withColumn(
        "reused", F.coalesce("reused", F.lit(False)))


def repair_translations(
    corpus: DataFrame,
    backend: TranslationBackend,
    languages: DataFrame | None = None,
    target_lang: str = "en",
    batch_size: int = 10,
    max_length: int | None = None,
) -> DataFrame:
    """The corpus with its failed translations made anew, and whether a row was ``retried``.

    With ``languages`` a row is translated from its own LANGUAGE, and rows of other languages keep
    what they have; without it all failed rows are translated with no source language.  Only
    the rows to translate are moved and reach the model; all others pass as they are.
    """
    ship_package(corpus.sparkSession)
    if languages is None:
        marked = corpus.withColumn("retried", has_failed())
    else:
        marked = with_supported_flag(corpus, languages, flag="retried").withColumn(
            "retried", F.col("retried") & has_failed())
    source = None if languages is None else "LANGUAGE"
    translated = translation_column(backend, "TEXT", source, target_lang, batch_size, max_length)
    repaired = spread_rows(marked.where("retried")).withColumn("ENG_TEXT", translated)
    return marked.where("NOT retried").unionByName(repaired)
