"""Contiguous shards of a file and the names of their output objects.

A file of ``n`` rows cut into ``k`` shards gives the first ``r = n mod k`` shards
``q + 1`` rows and the rest ``q = n div k`` rows; a file with fewer than ``k``
rows puts row ``x`` in shard ``x`` and leaves the other shards empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integer division of non-negative bigints; NULL when ``b`` is NULL or 0."""
    return F.try_divide(a.cast("bigint") - F.try_mod(a.cast("bigint"), b), b).cast("bigint")


def contiguous_shard(row_index, n_rows, n_shards) -> Column:
    """Shard number of the row at 0-based position ``row_index``, in integer arithmetic."""
    x = _col(row_index).cast("bigint")
    n = _col(n_rows).cast("bigint")
    k = _col(n_shards).cast("bigint")
    q = _div(n, k)
    r = n - q * k
    big = r * (q + 1)
    return (
        F.when(x < big, _div(x, q + 1))
        .otherwise(r + _div(x - big, F.nullif(q, F.lit(0).cast("bigint"))))
        .cast("int")
    )


def shards_for_size(n_rows, target_rows: int) -> Column:
    """Shard count for a target shard size: ``max(1, n div target)``."""
    n = _col(n_rows).cast("bigint")
    return F.greatest(F.lit(1).cast("bigint"), _div(n, F.lit(int(target_rows)).cast("bigint"))).cast(
        "int"
    )


def build_object_name(source_file, shard_id) -> Column:
    """``<source_file>_<shard_id>.parquet``."""
    return F.concat(
        _col(source_file), F.lit("_"), _col(shard_id).cast("string"), F.lit(".parquet")
    )


# A shard object's whole name: any text, an underscore, ASCII digits, '.parquet'.
OBJECT_NAME_PATTERN = r"(?s)^(.*)_([0-9]+)\.parquet\z"


def parse_object_name(object_name) -> tuple[Column, Column]:
    """Split an object name into (source_file, shard_id), both NULL when it does not parse.

    The last underscore before the digits is the split point.  Digits may have leading
    zeros; a number beyond the int range gives NULL.
    """
    name = _col(object_name)
    matches = name.rlike(OBJECT_NAME_PATTERN)
    shard_id = F.when(matches, F.regexp_extract(name, OBJECT_NAME_PATTERN, 2).try_cast("int"))
    source_file = F.when(shard_id.isNotNull(), F.regexp_extract(name, OBJECT_NAME_PATTERN, 1))
    return source_file, shard_id


def is_exact_name(object_name, source_file, shard_id) -> Column:
    """True for the name that a shard's object is written under, not for others that parse like it."""
    return F.coalesce(build_object_name(source_file, shard_id) == _col(object_name), F.lit(False))
