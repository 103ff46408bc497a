"""Parquet scans of caption datasets.

All scans are lazy: column pruning and filter pushdown reach the Parquet reader
because nothing here materialises rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from captionprep.config import path_join


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(path_join(tables_dir, f"{name}.parquet"))


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_parquet(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a folder or a list of Parquet files as one table.

    With ``schema`` the given columns are read by name: stored columns keep their
    values, columns the files lack are NULL, and stored columns left out of the
    schema are not read at all.  Without it the schema comes from the files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*_as_list(paths))


def scan_skip_corrupt(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read Parquet files, skipping files that cannot be read unless ``strict``.

    In tolerant mode the schema, when not given, is merged from the footers of the
    readable files, so an unreadable file that happens to sort first cannot break
    schema inference.  In strict mode an unreadable file fails the read.
    """
    reader = spark.read.option("ignoreCorruptFiles", "false" if strict else "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif not strict:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*_as_list(paths))


def scan_selected_files(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    file_column: str = "source_file",
    position_column: str = "row_index",
) -> DataFrame:
    """Read chosen Parquet files of a folder and keep each row's file and position.

    ``file_names`` are base names inside ``folder``; ``None`` reads every
    ``*.parquet`` file.  Checksum files (``.<name>.crc``) and markers such as
    ``_SUCCESS`` are never opened: only the named files are listed, and a folder
    read keeps ``*.parquet`` names only.  ``file_column`` is the file's base name
    and ``position_column`` the row's 0-based position in its file, both taken
    from the scan's file metadata, so they stay right however the files are split
    into tasks.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if file_names is None:
        df = reader.option("pathGlobFilter", "*.parquet").parquet(folder)
    else:
        names = list(file_names)
        if not names:
            raise ValueError("no file names given")
        bad = [n for n in names if "/" in n or n.startswith((".", "_"))]
        if bad:
            raise ValueError(f"not plain data file names: {bad}")
        df = reader.parquet(*[path_join(folder, n) for n in names])
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns if c not in (file_column, position_column)],
        F.col("_metadata.file_name").alias(file_column),
        F.col("_metadata.row_index").alias(position_column),
    )
