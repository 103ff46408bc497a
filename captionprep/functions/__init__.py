"""Column expressions shared by the operators and jobs."""

from captionprep.functions.shards import (
    build_object_name,
    contiguous_shard,
    parse_object_name,
    shards_for_size,
)
from captionprep.functions.text import code_point_length, millions_label, pieces
from captionprep.functions.vectors import dot_product, has_nan, l2_norm

__all__ = [
    "build_object_name",
    "code_point_length",
    "contiguous_shard",
    "dot_product",
    "has_nan",
    "l2_norm",
    "millions_label",
    "parse_object_name",
    "pieces",
    "shards_for_size",
]
