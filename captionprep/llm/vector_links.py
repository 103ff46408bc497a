"""Near-duplicate embeddings by product quantisation.

Vectors are sorted into inverted lists by their nearest coarse centroid, and what is left
of a vector is stored as one code per subspace.  A query looks up its distance to every
code once, after which the distance to a stored vector is a sum of table entries.  The
error that the codes make is stored with them, so this sum can rule a vector out but never
loses one; what passes is compared by exact cosine.

A vector close to the border of its list is looked for in the lists beyond the border as
well.  Two vectors on either side of a border are at least as far apart as their distances
to it together, so of any two linked vectors one lies within half the linking distance.
That one finds the other, and the link is counted for both.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.graph import connected_components, stored

MIN_COSINE = 0.95
SAMPLE_ROWS = 20_000  # vectors that the centroids and codes are fitted on
LIST_ROWS = 1_000  # vectors in a list on average
SUBSPACES = 8
CODES = 256
BLOCK_ROWS, BLOCK_QUERIES = 2_000, 20_000  # most that one comparison task holds, on average
_STEP = 250  # queries compared at once


class Quantiser(NamedTuple):
    centroids: np.ndarray  # lists x dimensions
    codebooks: list[np.ndarray]  # by subspace: codes x its dimensions
    cuts: np.ndarray  # where the subspaces begin and end


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def fit_quantiser(sample: np.ndarray, n_lists: int) -> Quantiser:
    """Coarse centroids, and codes for what they leave, fitted on unit vectors."""
    centroids = _k_means(sample, n_lists)
    left = sample - centroids[_nearest(sample, centroids)]
    cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
    books = [_k_means(left[:, a:b], CODES) for a, b in zip(cuts[:-1], cuts[1:])]
    return Quantiser(centroids, books, cuts)


def _unit(vectors: pa.Array, dtype: str) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors.to_pylist()), dtype).reshape(len(vectors), -1).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _encode(x: np.ndarray, fitted: Quantiser) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """List, codes and coding error of unit vectors."""
    own = _nearest(x, fitted.centroids)
    left = x - fitted.centroids[own]
    parts = list(zip(fitted.codebooks, fitted.cuts[:-1], fitted.cuts[1:]))
    codes = np.stack([_nearest(left[:, a:b], book) for book, a, b in parts], axis=1)
    missed = sum(((left[:, a:b] - book[codes[:, i]]) ** 2).sum(1) for i, (book, a, b) in enumerate(parts))
    return own, codes.astype(np.uint8), np.sqrt(missed)


def _probes(x: np.ndarray, own: np.ndarray, fitted: Quantiser, reach: float) -> list[np.ndarray]:
    """For each vector its own list and those whose border lies within ``reach``."""
    centres = fitted.centroids
    scores = x @ centres.T - (centres**2).sum(1) / 2
    apart = np.sqrt(np.maximum(((centres[own][:, None] - centres[None]) ** 2).sum(2), 1e-30))
    near = (scores[np.arange(len(x)), own][:, None] - scores) / apart <= reach
    near[np.arange(len(x)), own] = True
    return [np.flatnonzero(row) for row in near]


def _spread(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Give linked positions the smallest label among them."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (low == labels[a]).all() and (low == labels[b]).all():
            return labels
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        labels = labels[labels]


def link_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine`` and
    ``component_id`` is the smallest id that links lead to, the vector's own included.
    NULL, empty and zero vectors and those with NULL or non-finite components are linked
    with nothing, as are vectors of another length than most.  Equal
    vectors are compared as one and count as many; links are counted and reduced to a
    spanning forest where they are found, so no list of all pairs is ever made.
    """
    spark = vectors.sparkSession
    dtype = "<f4" if dict(vectors.dtypes)[embedding] == "array<float>" else "<f8"
    values = F.col(embedding)
    finite = ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(finite & F.exists(values, lambda v: v != 0), F.lit(False))

    @F.arrow_udf("binary")
    def packed(arrays: pa.Array) -> pa.Array:
        return pa.array([x.values.to_numpy(zero_copy_only=False).astype(dtype).tobytes() if x.is_valid else None
                         for x in arrays], pa.binary())

    rows = vectors.select(F.col(vec_id).alias("vec_id"), packed(F.when(usable, values)).alias("vector"))
    rows = stored(rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    sample = rows.where("vector is not null").orderBy("node").limit(SAMPLE_ROWS).select("vector").collect()
    width = Counter(len(r.vector) for r in sample).most_common(1)[0][0] if sample else 0
    sample = [bytes(r.vector) for r in sample if len(r.vector) == width]
    classes = (
        rows.where(F.length("vector") == width).groupBy("node", "vector")
        .agg(F.count("*").alias("weight"))
    )
    n_lists = max(1, min(classes.count() // LIST_ROWS, len(sample) // 8))
    none = spark.createDataFrame([], "node long, n long, root long")
    found = none
    if sample:
        fitted = fit_quantiser(_unit(pa.array(sample), dtype), n_lists)
        found = stored(_compared(classes, fitted, dtype, min_cosine), "vector-links")
    counts = found.where("n > 0").groupBy("node").agg(F.sum("n").alias("n"))
    roots = stored(connected_components(found.where("root is not null").select(
        F.col("node").alias("a"), F.col("root").alias("b"))), "vector-components")
    copies = classes.select("node", (F.col("weight") - 1).alias("copies"))
    placed = (
        rows.select("vec_id", "node").join(counts, "node", "left").join(copies, "node", "left")
        .join(roots, "node", "left")
        .select("vec_id", F.coalesce("root", "node").alias("group"),
                (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(0))).alias("n_links"))
    )
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    return placed.join(smallest, "group", "left").select(
        "vec_id", "n_links", F.coalesce("smallest", "vec_id").alias("component_id"))


def _compared(classes: DataFrame, fitted: Quantiser, dtype: str, min_cosine: float) -> DataFrame:
    """Rows of (node, n, root): links counted for a node, or a node and one it is connected to."""
    radius = float(np.sqrt(2 - 2 * min_cosine))
    reach = radius / 2 + 1e-9

    @F.arrow_udf("struct<list:int,codes:binary,missed:double,probes:array<int>>")
    def placed(vectors: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(vectors), 500):
            x = _unit(vectors[at : at + 500], dtype)
            own, codes, missed = _encode(x, fitted)
            parts += zip(own.tolist(), map(bytes, codes), missed.tolist(), _probes(x, own, fitted, reach))
        return pa.StructArray.from_arrays(
            [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary()),
             pa.array([p[2] for p in parts], pa.float64()),
             pa.array([p[3].astype(np.int32) for p in parts], pa.list_(pa.int32()))],
            ["list", "codes", "missed", "probes"])

    index = stored(classes.withColumn("at", placed("vector")).select("node", "vector", "weight", "at.*"), "index")
    asked = index.select(
        "node", "vector", "weight", F.col("list").alias("home"), F.explode("probes").alias("list"))
    # A list that holds or draws more than a task should hold is dealt out in blocks.
    blocks = (
        index.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "list")
    )

    def block(count: str, salt: int):
        return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(count))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    stock = (
        index.join(blocks, "list")
        .withColumn("row_block", block("row_blocks", 1)).withColumn("query_block", every("query_blocks"))
    )
    queries = (
        asked.join(blocks, "list")
        .withColumn("query_block", block("query_blocks", 2)).withColumn("row_block", every("row_blocks"))
    )

    def compare(key, asked: pa.Table, stock: pa.Table) -> pa.Table:
        centroid = fitted.centroids[key[0].as_py()]
        empty = pa.table({"node": pa.array([], pa.int64()), "n": pa.array([], pa.int64()),
                          "root": pa.array([], pa.int64())})
        if not len(asked) or not len(stock):
            return empty
        q, x = (_unit(t["vector"].combine_chunks(), dtype) for t in (asked, stock))
        q_nodes, x_nodes, weights = (
            c.to_numpy() for c in (asked["node"], stock["node"], stock["weight"]))
        q_weights, homes = asked["weight"].to_numpy(), asked["home"].to_numpy()
        # Pairs of a stored vector and a list that it asks itself, each as one number.
        probes, n_lists = stock["probes"].combine_chunks(), len(fitted.centroids)
        asking = pc.list_parent_indices(probes).to_numpy() * n_lists + probes.flatten().to_numpy()
        codes = np.frombuffer(b"".join(stock["codes"].to_pylist()), np.uint8).reshape(len(x), -1)
        limits = (radius + stock["missed"].to_numpy() + 1e-9) ** 2
        nodes, places = np.unique(np.concatenate((q_nodes, x_nodes)), return_inverse=True)
        q_places, x_places = places[: len(q)], places[len(q) :]
        labels, counts = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        for at in range(0, len(q), _STEP):
            left = q[at : at + _STEP] - centroid
            distances = np.zeros((len(left), len(x)))
            for i, (book, a, b) in enumerate(zip(fitted.codebooks, fitted.cuts[:-1], fitted.cuts[1:])):
                table = ((left[:, None, a:b] - book[None]) ** 2).sum(2)
                distances += table[:, codes[:, i]]
            near_q, near_x = np.nonzero(distances <= limits)
            near_q += at
            for part in range(0, len(near_q), 100_000):
                a, b = near_q[part : part + 100_000], near_x[part : part + 100_000]
                linked = (np.einsum("ij,ij->i", q[a], x[b]) >= min_cosine) & (q_nodes[a] != x_nodes[b])
                a, b = a[linked], b[linked]
                np.add.at(counts, q_places[a], weights[b])
                unasked = ~np.isin(b * n_lists + homes[a], asking)
                np.add.at(counts, x_places[b[unasked]], q_weights[a[unasked]])
                labels = _spread(q_places[a], x_places[b], labels)
        some, moved = counts > 0, labels != np.arange(len(nodes))
        zeros, nulls = np.zeros(int(moved.sum()), np.int64), pa.nulls(int(some.sum()), pa.int64())
        return pa.table({
            "node": pa.array(np.concatenate((nodes[some], nodes[moved]))),
            "n": pa.array(np.concatenate((counts[some], zeros))),
            "root": pa.concat_arrays([nulls, pa.array(nodes[labels[moved]])]),
        })

    keys = ["list", "row_block", "query_block"]
    queries, stock = queries.toDF(*queries.columns), stock.toDF(*stock.columns)  # two tables of one origin
    return queries.groupBy(*keys).cogroup(stock.groupBy(*keys)).applyInArrow(
        compare, "node long, n long, root long")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; ``kept`` marks one of each."""
    ship_package(spark)
    vectors = spark.read.parquet(path_join(tables_dir, "embeddings.parquet"))
    return link_vectors(vectors).withColumn("kept", F.equal_null("vec_id", "component_id"))
