"""Pairing embeddings and their dot product."""

from __future__ import annotations

import pytest

from captionprep.operators.similarity import check_pairable, dot_similarity, pair_embeddings
from captionprep.plans.similarity_jobs import with_pairs

SCHEMA = "variant string, modality string, part int, row_index bigint, embedding array<float>"


def test_dot_of_a_pair(spark):
    df = spark.createDataFrame(
        [("o", "image", 0, 0, [1.0, 2.0]), ("o", "text", 0, 0, [3.0, 4.0])], SCHEMA
    )
    assert [r.similarity for r in dot_similarity(pair_embeddings(df)).collect()] == [11.0]


def test_unequal_lengths_fail(spark):
    df = spark.createDataFrame([("o", "image", 0, 0, [1.0, 2.0]), ("o", "text", 0, 0, [3.0])], SCHEMA)
    with pytest.raises(ValueError):
        check_pairable(df)


def test_unequal_row_counts_fail(spark):
    df = spark.createDataFrame(
        [("o", "image", 0, 0, [1.0]), ("o", "image", 0, 1, [1.0]), ("o", "text", 0, 0, [3.0])], SCHEMA
    )
    with pytest.raises(ValueError):
        pair_embeddings(df)


def test_equal_gaps_in_the_positions_are_allowed(spark):
    df = spark.createDataFrame(
        [("o", m, 0, i, [1.0]) for m in ("image", "text") for i in (0, 2)], SCHEMA
    )
    assert sorted(r.row_index for r in pair_embeddings(df).collect()) == [0, 2]


def test_a_variant_without_pairs_is_left_out_of_summaries(spark):
    df = spark.createDataFrame(
        [("o", "image", 0, 0, [1.0]), ("o", "text", 0, 0, [2.0]), ("p", "image", 0, 0, [1.0])], SCHEMA
    )
    assert {r.variant for r in with_pairs(df).collect()} == {"o"}
