"""Readers and writers of caption tables and embedding matrices."""
from captionprep.sources.parquet import (
    read_table,
    scan_parquet,
    scan_selected_files,
    scan_skip_corrupt,
)
from captionprep.sources.sinks import write_once, write_partitions

__all__ = [
    "read_table",
    "scan_parquet",
    "scan_selected_files",
    "scan_skip_corrupt",
    "write_once",
    "write_partitions",
]
