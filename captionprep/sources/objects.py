"""Single-file objects under exact names, and the listing of a folder of them."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import ship_package


def locate(path: str):
    """PyArrow file system and inner path of a path or URI as Spark names it."""
    from pyarrow import fs as pafs

    # Hadoop names S3 ``s3a://``; PyArrow names it ``s3://``.
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def put_object(folder: str, name: str, data: bytes) -> None:
    """Write one file of a folder that the executors reach too."""
    filesystem, root = locate(folder)
    filesystem.create_dir(root, recursive=True)
    with filesystem.open_output_stream(f"{root}/{name}") as out:
        out.write(data)


def write_objects(df: DataFrame, folder: str, name_col: str = "object_name") -> int:
    """Write the rows of each ``name_col`` as the one Parquet file ``<folder>/<name>``; return the rows.

    An object appears under its name only when it is complete, so a listing of the
    folder never shows half an object, and a repeated task replaces its object with
    the same rows.  One task writes an object, so use it where the rows of a name are
    bounded, as those of a shard of fixed target size are.
    """
    ship_package(df.sparkSession)

    def write(table: pa.Table) -> pa.Table:
        name = table.column(name_col)[0].as_py()
        filesystem, root = locate(folder)
        filesystem.create_dir(root, recursive=True)
        part, target = f"{root}/.{name}.{uuid.uuid4().hex}", f"{root}/{name}"
        pq.write_table(table, part, filesystem=filesystem)
        try:
            filesystem.move(part, target)
        except OSError:  # HDFS does not rename onto an object left by an earlier attempt
            pq.write_table(table, target, filesystem=filesystem)
            filesystem.delete_file(part)
        return pa.table({"n_rows": pa.array([table.num_rows], pa.int64())})

    written = df.groupBy(name_col).applyInArrow(write, "n_rows long")
    return written.agg(F.sum("n_rows")).first()[0] or 0


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as ``object_name``, ``size_bytes`` and ``last_modified``; no content is read.

    Markers, whose names start with ``_`` or ``.``, are left out.  A folder that does not exist
    has no objects, as object stores have no empty folders.
    """
    try:
        files = spark.read.format("binaryFile").load(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "object_name string, size_bytes long, last_modified timestamp")
    name = F.substring_index("path", "/", -1)
    return files.where(~name.startswith("_") & ~name.startswith(".")).select(
        name.alias("object_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
