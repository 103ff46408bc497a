"""Clean a text corpus for language-model training and encode it.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's
result to the shared work folder, so a stage that fails is repeated from stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from captionprep.config import path_join, ship_package
from captionprep.llm.decontamination import without_benchmark
from captionprep.llm.graph import stored
from captionprep.llm.language_id import with_known_language
from captionprep.llm.line_templates import drop_recurring_lines
from captionprep.llm.near_duplicates import without_near_duplicates
from captionprep.llm.piece_encoding import piece_ids
from captionprep.llm.pieces import read_model


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    ship_package(spark)
    return with_known_language(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts."""
    return drop_recurring_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_benchmark(docs, spark.read.parquet(path_join(tables_dir, "benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    ship_package(spark)
    return docs.withColumn("piece_ids", piece_ids("text", read_model()))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder of tables, cleaned and encoded."""
    docs = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
