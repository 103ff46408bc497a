"""Embedding links against brute force."""

from __future__ import annotations

import numpy as np

from captionprep.llm.vector_links import link_vectors
from tests.llm.test_near_duplicates import components


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(1500, 32))
    close = np.concatenate([c + draw.normal(size=(n, 32)) * 0.2 for c, n in zip(centres, [60, 20, 5, 5, 2, 2])])
    x = np.concatenate((centres, close, 3 * centres[:5], centres[:5])).astype(np.float32)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0]]
    rows = [(i, v, 0) for i, v in enumerate([*x.tolist(), *odd])]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    found = {r.vec_id: r for r in link_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(rows))] == [*links.sum(1).tolist(), *[0] * len(odd)]
    expected = components(range(len(rows)), np.argwhere(links).tolist())
    assert {i: r.component_id for i, r in found.items()} == expected
    assert links.sum() > 1000


def test_no_link_is_lost_where_few_directions_vary(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(9000, 32)) / np.arange(1, 33) ** 1.5
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in link_vectors(table).collect()}
    assert [found[i] for i in range(len(x))] == links.tolist()


def test_empty_and_unusable_tables(spark):
    table = spark.createDataFrame([(1, None), (None, [0.0])], "vec_id long, embedding array<double>")
    found = sorted((tuple(r) for r in link_vectors(table).collect()), key=str)
    assert found == [(1, 0, 1), (None, 0, None)]
    assert link_vectors(table.limit(0)).count() == 0
