"""Translate a caption table from each row's language, with a choice for unsupported languages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionprep.config import ship_package
from captionprep.operators.languages import split_supported, with_supported_flag
from captionprep.translation.backends import TranslationBackend
from captionprep.translation.udf import spread_rows, translation_column

UNSUPPORTED_MODES = ("drop", "keep", "raise")


def translate_captions(
    captions: DataFrame,
    languages: DataFrame,
    backend: TranslationBackend,
    text_col: str = "TEXT",
    lang_col: str = "LANGUAGE",
    out_col: str = "ENG_TEXT",
    target_lang: str = "en",
    batch_size: int = 10,
    max_length: int | None = None,
    unsupported: str = "drop",
    bypass_target: bool = False,
) -> DataFrame:
    """Append ``out_col``, the translation of ``text_col`` from the row's own language.

    ``unsupported`` decides what happens to rows whose language the model does
    not list (NULL included): ``drop`` leaves them out, ``keep`` keeps them with a
    NULL translation, ``raise`` fails before any translation when there is one.
    With ``bypass_target`` rows already in ``target_lang`` keep their text
    instead of going through the model.  Rows are spread over one task per
    50,000 rows before the UDF, so inference runs in parallel whatever the input
    layout.
    """
    if unsupported not in UNSUPPORTED_MODES:
        raise ValueError(f"unsupported must be one of {UNSUPPORTED_MODES}")
    if unsupported == "keep":
        rows = with_supported_flag(captions, languages, lang_col, flag="_supported")
    else:
        rows, rejected = split_supported(captions, languages, lang_col)
        if unsupported == "raise":
            bad = rejected.select(lang_col).distinct().limit(5).collect()
            if bad:
                raise ValueError(f"languages the model does not accept: {[r[0] for r in bad]}")
        rows = rows.withColumn("_supported", F.lit(True))
    ship_package(captions.sparkSession)
    rows = spread_rows(rows)
    text = F.when(F.col("_supported"), F.col(f"`{text_col}`"))
    if bypass_target:
        text = F.when(F.col(lang_col) != F.lit(target_lang), text)
    translated = translation_column(backend, text, lang_col, target_lang, batch_size, max_length)
    if bypass_target:
        translated = F.when(
            F.col("_supported") & (F.col(lang_col) == F.lit(target_lang)), F.col(f"`{text_col}`")
        ).otherwise(translated)
    return rows.withColumn(out_col, translated).drop("_supported")
