"""Command line: the corpus jobs on Parquet paths.

    python -m captionprep.plans.cli translate-range DATASET SOURCE_FILE START END --output OUT \
        [--languages LANGS.parquet] [--lexicon LEXICON.parquet | --model NAME]
    python -m captionprep.plans.cli translate-resumable DATASET --output OUT \
        [--listing LISTING.parquet] [--target-rows 50000] [--max-shards N] \
        [--lexicon LEXICON.parquet | --model NAME]
    python -m captionprep.plans.cli merge MAIN ADDITIONAL --output OUT [--seed 42] [--partitions 128]
    python -m captionprep.plans.cli attach-scores CORPUS SCORES --output OUT [--partitions 128]
    python -m captionprep.plans.cli profile CORPUS [--output OUT] [--no-swap]
    python -m captionprep.plans.cli similarity EMBEDDINGS_FOLDER [--output OUT]

DATASET is either a folder of caption Parquet files (rows get their file name
and position from the scan) or a table that already has ``source_file`` and
``row_index`` columns.  Every output is written as Parquet to a folder that
must not exist yet (the resumable translation instead continues the folder it
is given).  Reports without ``--output`` are printed.  Translation without
``--lexicon`` uses the neural model backend.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.operators.languages import supported_codes
from captionprep.sources.parquet import scan_parquet, scan_selected_files, scan_skip_corrupt
from captionprep.sources.sinks import write_once
from captionprep.translation.backends import LexiconBackend, M2M100Backend, TranslationBackend

DEFAULT_MODEL = "facebook/m2m100_1.2B"


def _captions(spark: SparkSession, dataset: str, source_file: str | None = None) -> DataFrame:
    table = scan_parquet(spark, dataset)
    if {"source_file", "row_index"} <= set(table.columns):
        return table
    return scan_selected_files(spark, dataset, [source_file] if source_file else None)


def _backend(spark: SparkSession, languages: DataFrame | None, lexicon: str | None, model: str) -> TranslationBackend:
    if lexicon:
        return LexiconBackend.from_table(scan_parquet(spark, lexicon))
    codes = [r[0] for r in supported_codes(languages).collect()] if languages is not None else None
    return M2M100Backend(model, languages=codes)


def run_row_range(
    spark: SparkSession,
    dataset: str,
    source_file: str,
    start: int,
    end: int,
    output: str,
    languages: str | None = None,
    lexicon: str | None = None,
    model: str = DEFAULT_MODEL,
    target_lang: str = "en",
) -> None:
    """Translate and write rows ``start <= row_index < end`` of ``source_file``."""
    from captionprep.plans.translation_jobs import translate_row_range

    captions = _captions(spark, dataset, source_file)
    langs = scan_parquet(spark, languages) if languages else None
    backend = _backend(spark, langs, lexicon, model)
    if langs is None:
        langs = captions.select(F.col("LANGUAGE").alias("lang_code")).distinct()
    result = translate_row_range(captions, langs, backend, source_file, start, end, target_lang)
    result.write.mode("errorifexists").parquet(output)


def run_resumable(
    spark: SparkSession,
    dataset: str,
    output: str,
    listing: str | None = None,
    target_rows: int = 50_000,
    max_shards: int | None = None,
    lexicon: str | None = None,
    model: str = DEFAULT_MODEL,
    target_lang: str = "en",
) -> int:
    """Translate the pending shards of a caption dataset without language; returns the rounds run."""
    from captionprep.plans.translation_jobs import ResumableTranslation

    captions = _captions(spark, dataset)
    if listing:
        done = scan_parquet(spark, listing)
    else:
        done = spark.createDataFrame([], "object_name string")
    backend = _backend(spark, None, lexicon, model)
    job = ResumableTranslation(spark, captions, done, backend, output, target_rows=target_rows,
                               target_lang=target_lang)
    return job.run(max_shards_per_round=max_shards)


def run_merge(spark: SparkSession, main: str, additional: str, output: str, seed: int = 42,
              partitions: int = 128) -> None:
    """Merge two translated corpora (skipping unreadable files) and write them once."""
    from captionprep.plans.corpus_jobs import merge_corpora

    merged = merge_corpora(scan_skip_corrupt(spark, main), scan_skip_corrupt(spark, additional), seed, partitions)
    write_once(merged, output)


def run_attach_scores(spark: SparkSession, corpus: str, scores: str, output: str, partitions: int = 128) -> None:
    """Left-join the scores on hash and write the scored corpus once."""
    from captionprep.operators.corpus import attach_scores, project_columns

    side = project_columns(scan_skip_corrupt(spark, scores), ["hash", "prediction"])
    write_once(attach_scores(scan_skip_corrupt(spark, corpus), side), output, partitions=partitions)


def profile_report(spark: SparkSession, corpus: str, swap: bool = True) -> DataFrame:
    """The 16-row profile of a corpus with millions labels."""
    from captionprep.operators.stats import with_millions_label
    from captionprep.plans.corpus_jobs import profile

    return with_millions_label(profile(scan_parquet(spark, corpus), swap=swap))


def similarity_report_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity deciles per variant of a folder of ``.npy`` embedding matrices."""
    from captionprep.plans.similarity_jobs import similarity_report
    from captionprep.sources.npy import read_npy_embeddings

    return similarity_report(read_npy_embeddings(spark, folder))


def _report(df: DataFrame, output: str | None) -> None:
    if output:
        write_once(df, output)
    else:
        df.show(100, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Caption corpus preparation jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("translate-range", help="translate rows START to END of one file")
    p.add_argument("dataset")
    p.add_argument("source_file")
    p.add_argument("start", type=int)
    p.add_argument("end", type=int)
    p.add_argument("--output", required=True)
    p.add_argument("--languages")
    p.add_argument("--lexicon")
    p.add_argument("--model", default=DEFAULT_MODEL)
    p.add_argument("--target-lang", default="en")

    p = sub.add_parser("translate-resumable", help="translate the pending shards of a dataset without language")
    p.add_argument("dataset")
    p.add_argument("--output", required=True)
    p.add_argument("--listing")
    p.add_argument("--target-rows", type=int, default=50_000)
    p.add_argument("--max-shards", type=int)
    p.add_argument("--lexicon")
    p.add_argument("--model", default=DEFAULT_MODEL)
    p.add_argument("--target-lang", default="en")

    p = sub.add_parser("merge", help="merge and deduplicate two translated corpora")
    p.add_argument("main")
    p.add_argument("additional")
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--partitions", type=int, default=128)

    p = sub.add_parser("attach-scores", help="left-join aesthetic scores on hash")
    p.add_argument("corpus")
    p.add_argument("scores")
    p.add_argument("--output", required=True)
    p.add_argument("--partitions", type=int, default=128)

    p = sub.add_parser("profile", help="row count and range counts of a corpus")
    p.add_argument("corpus")
    p.add_argument("--output")
    p.add_argument("--no-swap", action="store_true")

    p = sub.add_parser("similarity", help="image-text similarity deciles of .npy embeddings")
    p.add_argument("folder")
    p.add_argument("--output")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"captionprep-{args.command}").getOrCreate()
    if args.command == "translate-range":
        run_row_range(spark, args.dataset, args.source_file, args.start, args.end, args.output,
                      args.languages, args.lexicon, args.model, args.target_lang)
    elif args.command == "translate-resumable":
        run_resumable(spark, args.dataset, args.output, args.listing, args.target_rows, args.max_shards,
                      args.lexicon, args.model, args.target_lang)
    elif args.command == "merge":
        run_merge(spark, args.main, args.additional, args.output, args.seed, args.partitions)
    elif args.command == "attach-scores":
        run_attach_scores(spark, args.corpus, args.scores, args.output, args.partitions)
    elif args.command == "profile":
        _report(profile_report(spark, args.corpus, swap=not args.no_swap), args.output)
    elif args.command == "similarity":
        _report(similarity_report_of_folder(spark, args.folder), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
