"""Language identification with rank-order n-gram profiles.

A profile is the list of a language's most frequent character n-grams, most frequent
first.  A document gets the language whose profile lies closest to its own by the
out-of-place distance: the sum, over the document's n-grams, of how far each stands from
its rank in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.graph import spare_names

PROFILE_SIZE = 400
UNDETERMINED = "und"
MIN_SCORE = 0.2  # texts in a learned language score about 0.4 and more

_SPACE = 1  # stands for every run of characters that are not letters
_BITS = 21  # of a code point
_CHUNK = 1_000_000  # characters whose n-grams are counted at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; the space mark for all other characters."""
    table = np.full(0x110000, _SPACE, np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def _ngrams(text: str) -> np.ndarray:
    """The 1-, 2- and 3-grams of ``text`` packed into integers, empty without a letter."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    edge = np.array([_SPACE], np.uint64)
    codes = np.concatenate((edge, codes, edge))
    codes = codes[np.concatenate(([True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)))]
    if len(codes) < 2:
        return np.empty(0, np.uint64)
    pairs = codes[:-1] << np.uint64(_BITS) | codes[1:]
    triples = pairs[:-1] << np.uint64(_BITS) | codes[2:]
    return np.concatenate((codes[codes != _SPACE], pairs, triples))


def _ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, ties by value."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        waiting: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def counted(lang):
            values, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            sizes.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                 pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

        for text, lang in zip(batch.column(0), batch.column(1)):
            waiting.setdefault(lang.as_py(), []).append(_ngrams(text.as_py()))
            sizes[lang.as_py()] = sizes.get(lang.as_py(), 0) + len(text.as_py())
            if sizes[lang.as_py()] >= _CHUNK:
                yield counted(lang.as_py())
        for lang in list(waiting):
            yield counted(lang)


def fit_profiles(
    labelled: DataFrame, text: str = "text", label: str = "lang", size: int = PROFILE_SIZE
) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, counted over all labelled rows.

    Rows without text or label are left out.  The n-grams are counted in the tasks and
    summed by Spark; only the finished profiles reach the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("lang")).dropna()
    counts = (
        rows.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predict_language(text, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """Struct of ``lang`` and ``score``: the closest profile and how close it is, 0 to 1.

    A NULL text or one without a letter gives ``und`` with score 0, as does every text
    when no profile was learned.  Equally close languages are settled by name.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        grams = np.array(profiles[name], np.uint64)
        order = np.argsort(grams)
        tables.append((grams[order], order))

    def classify(value: str | None) -> tuple[str, float]:
        own = _ranked(_ngrams(value), size) if value else ()
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        distances = []
        for grams, ranks in tables:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            moved = np.abs(ranks[at] - np.arange(len(own)))
            distances.append(int(np.where(grams[at] == own, moved, size).sum()))
        best = int(np.argmin(distances))
        return names[best], 1.0 - distances[best] / (size * len(own))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        results = [classify(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in results], pa.string()),
             pa.array([x[1] for x in results], pa.float64())], ["lang", "score"])

    return predicted(F.col(text) if isinstance(text, str) else text)


def held_out(doc_id) -> Column:
    """True for the quarter of documents that training never sees, a fixed choice by id."""
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(key) % 4 == 2


def with_known_language(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "lang",
    languages: Sequence[str] | None = None, min_score: float = MIN_SCORE,
) -> DataFrame:
    """The documents in one of the languages learned from the labelled ones, or in one of ``languages``.

    A text that is close to no profile is in another language or in none, and goes, as does
    one without a letter.  Where no document has a label to learn from, or there is no column
    of labels, all stay.
    """
    profiles = fit_profiles(documents.where(~held_out(doc_id)), text, label) if label in documents.columns else {}
    if not profiles:
        return documents
    (found,) = spare_names(documents, "found")
    wanted = [name for name in profiles if languages is None or name in languages]
    judged = documents.withColumn(found, predict_language(text, profiles))
    return judged.where(F.col(found)["lang"].isin(wanted) & (F.col(found)["score"] >= min_score)).drop(found)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones not held out."""
    ship_package(spark)
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    documents = documents.withColumn("held_out", held_out("doc_id"))
    profiles = fit_profiles(documents.where(~F.col("held_out")))
    found = documents.select(
        "doc_id", "held_out", predict_language("text", profiles).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score")
    )
