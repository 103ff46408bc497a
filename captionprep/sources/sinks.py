"""Writers: write-once Parquet and per-partition replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_once(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet to a new folder; fail if the folder exists.

    ``partitions`` spreads rows evenly (round-robin) over that many output files;
    it does not change any row.
    """
    if partitions is not None:
        df = df.repartition(int(partitions))
    df.write.mode("errorifexists").parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    replace_present: bool = True,
    cluster: bool = True,
) -> None:
    """Write ``df`` partitioned by ``keys``.

    With ``replace_present`` (the default) only the partitions that ``df``
    contains are replaced; every other partition under ``path`` stays as it is.
    This makes a retried or repeated write of the same partitions idempotent.
    With ``cluster`` rows are first hash-clustered by the keys so each partition
    is written by one task as few files; use it only when every partition's size
    is bounded, as a shard's is, and turn it off for keys that may be hot.
    """
    keys = list(keys)
    if cluster:
        df = df.repartition(*keys)
    writer = df.write.partitionBy(*keys)
    if replace_present:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
