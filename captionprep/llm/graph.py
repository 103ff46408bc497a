"""Connected components of links between rows, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionprep.config import fresh_dir, work_root


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so it is computed once.

    Later steps survive lost executors, since they read files that all of them reach.
    """
    folder = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of (node, root) for every node of the links ``a``, ``b``; connected nodes share a root.

    Every node is merged into the neighbour whose hash is smallest in this round, and the
    links between merged nodes go on to the next round.  Each round removes a good part of
    the nodes, whatever the shape of the graph, so chains take few rounds as well.  Links
    never leave the executors, and a node with very many links is reduced before it moves.
    """
    work_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where("a != b").distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not rounds or not edges.isEmpty():
        order = F.lit(len(rounds))
        # (hash, node) packed in one comparable value keeps the smallest neighbour.
        nearest = edges.groupBy("a").agg(
            F.min(F.struct(F.xxhash64("b", order).alias("h"), F.col("b").alias("node"))).alias("m"))
        own = F.struct(F.xxhash64("a", order).alias("h"), F.col("a").alias("node"))
        merged = nearest.select(F.col("a").alias("node"), F.least("m", own)["node"].alias("root")).checkpoint()
        rounds.append(merged)
        a, b = (merged.select(F.col("node").alias(x), F.col("root").alias(f"to_{x}")) for x in "ab")
        edges = (
            edges.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .where("a != b").distinct().checkpoint()
        )
    result = rounds.pop()
    while rounds:
        later = result.select(F.col("node").alias("root"), F.col("root").alias("last"))
        result = rounds.pop().join(later, "root", "left").select(
            "node", F.coalesce("last", "root").alias("root"))
    return result


def spare_names(rows: DataFrame, *wanted: str) -> list[str]:
    """Column names like the wanted ones that no column of ``rows`` has, in any case of letters."""
    taken, found = {c.lower() for c in rows.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found
