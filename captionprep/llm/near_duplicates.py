"""Near-duplicate documents by min-max hashing.

Two documents are linked if their sets of word shingles have a Jaccard similarity of at
least 0.8.  Each random order of the shingles gives two entries of a document's signature,
the smallest and the largest shingle, so half as many hashes are worked out as with plain
MinHash.  Bands of entries that agree name candidates, and every link is confirmed on the
full sets.  Documents with equal sets are one node from the start.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.graph import connected_components, spare_names, stored
from captionprep.llm.worker_memory import free_memory

SIMILARITY_PERCENT = 80
BANDS = 24  # of two orders each; a pair at the threshold escapes all with probability 3e-6
BLOCK_SHINGLES = 500_000  # of a band's members, compared by one task with as many others
_CHUNK = 2_000_000  # bytes of text hashed at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_draws = np.random.default_rng(20)
_LETTERS = _draws.integers(0, 1 << 64, 256, np.uint64)
_FACTORS = _draws.integers(0, 1 << 64, 2 * BANDS, np.uint64) | np.uint64(1)
_SHIFTS = _draws.integers(0, 1 << 64, 2 * BANDS, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def run(base: int) -> np.ndarray:
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def _chunk_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Distinct hashed ``n``-word shingles of each text, worked out for all texts together."""
    data = _LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    size = 1 << max(16, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers[: len(data)], out=sums[1:])
    white = _WHITE[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    words = _mixed((sums[ends] - sums[starts]) * inverses[starts])
    firsts = np.cumsum([1] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts, firsts)
    runs = words.copy()
    for i in range(1, n):
        runs = _mixed(runs[:-1] + np.uint64(i)) + words[i:]
    found = []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= n:
            found.append(np.unique(runs[begin : end - n + 1]))
        elif end > begin:  # a shorter text is a single shingle
            whole = words[begin]
            for i in range(begin + 1, end):
                whole = _mixed(whole[None] + np.uint64(7))[0] + words[i]
            found.append(np.array([whole], np.uint64))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    found, waiting, size = [], [], 0
    for text in texts:
        waiting.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(waiting[-1])
        if size >= _CHUNK:
            found += _chunk_sets(waiting, n)
            waiting, size = [], 0
    return found + (_chunk_sets(waiting, n) if waiting else [])


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of each non-empty set, and its bands."""
    flat = np.concatenate(sets)
    at = np.cumsum([0] + [len(s) for s in sets[:-1]])
    sizes = np.array([len(s) for s in sets], np.uint64)
    nodes = _mixed(np.add.reduceat(_mixed(flat), at) + sizes)
    bands = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        value = np.full(len(sets), band, np.uint64)
        for order in (2 * band, 2 * band + 1):
            ranked = flat * _FACTORS[order] + _SHIFTS[order]
            for end in (np.minimum, np.maximum):
                value = _mixed(value + end.reduceat(ranked, at))
        bands[:, band] = value
    return nodes.astype(np.int64), bands.astype(np.int64)


def signature(text, words: int):
    """Struct of the set's size, its fingerprint ``node`` (NULL if empty) and its bands."""
    kind = "struct<n:long,node:long,bands:array<long>>"

    @F.arrow_udf(kind)
    def signed(texts: pa.Array) -> pa.Array:
        free_memory()
        nodes, bands, sizes = [], [], []
        sets = shingle_sets(texts, words)
        for i in range(0, len(sets), 500):
            part = sets[i : i + 500]
            filled = [s for s in part if len(s)]
            found = zip(*_signatures(filled)) if filled else iter(())
            for s in part:
                node, own = next(found) if len(s) else (None, [])
                nodes.append(node)
                bands.append(own)
                sizes.append(len(s))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["n", "node", "bands"])

    return signed(F.col(text) if isinstance(text, str) else text)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(b, "b").join(a, "a").where(shared * 100 >= union * percent).select("a", "b")


def _meeting_roots(roots: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Pairs of roots whose components are joined by a link between two of these sets.

    Sets of one block are compared only if all are of that block.  Components that have met
    count as one from then on, so there are fewer pairs than components.
    """
    _, labels = np.unique(roots, return_inverse=True)
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    at = np.concatenate(([0], np.cumsum(sizes)))
    across = blocks.min() != blocks.max()
    found = []
    for i in np.flatnonzero(labels != np.bincount(labels).argmax()):
        own = np.zeros(len(shingles), np.int32)
        own[codes[at[i] : at[i + 1]]] = 1
        shared = np.add.reduceat(own[codes], at[:-1])
        near = (shared * 100 >= (sizes + sizes[i] - shared) * percent) & (labels != labels[i])
        if across:
            near &= blocks != blocks[i]
        met, first = np.unique(labels[near], return_index=True)
        found += [(roots[i], root) for root in roots[near][first]]
        labels[np.isin(labels, met)] = labels[i]
    return found


def _links_between_components(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between roots, found among the members (band, node, n, root) of each band.

    The members of a large band are dealt out in blocks, and every two blocks meet in a task.
    """
    spread = placed.groupBy("band").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (
        placed.join(spread, "band").withColumn("block", own).withColumn("other", others)
        .withColumn("meeting", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")))
        .select("meeting", "block", "node", "n", "root")
    )
    dealt = stored(dealt, "meetings")
    total = dealt.agg(F.sum("n")).first()[0] or 0

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting")
        meetings, roots, blocks = (table[c].to_numpy() for c in ("meeting", "root", "block"))
        shingles = table["shingles"].combine_chunks()
        bounds = np.flatnonzero(np.diff(meetings)) + 1
        found = []
        for start, end in zip([0, *bounds], [*bounds, len(meetings)]):
            sets = [x.values.to_numpy() for x in shingles[start:end]]
            found += _meeting_roots(roots[start:end], blocks[start:end], sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    task = F.pmod(F.col("meeting"), F.lit(total // BLOCK_SHINGLES + 1))
    return dealt.drop("n").join(sets, "node").groupBy(task).applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, group and component_id.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    ``group`` is a number that the documents of a component share; it is NULL for a text
    without words, which is linked with nothing.  Repeated rows and rows that share an id
    or have none are documents of their own; NULL ids are passed over for the smallest.

    Candidates of a band are compared with the band's smallest and largest member first.
    That joins most of a group at the cost of one comparison per member.  Members that are
    still apart are compared inside tasks, which report only the components that meet.
    """

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.astype(np.int64) for s in shingle_sets(texts, words)], pa.list_(pa.int64()))

    signed = stored(
        documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         signature(text, words).alias("s"))
        .select("doc_id", "text_hash", "s.*"), "signatures")
    nodes = signed.where("node is not null").dropDuplicates(["node"])
    banded = stored(nodes.select("node", "n", F.explode("bands").alias("band")), "bands")
    ends = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = stored(banded.join(ends, "band"), "members")

    similar_size = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    sizes = members.groupBy("node").agg(F.max("n").alias("m"))
    first = members.select("node", "n", F.explode(F.array("low", "high")).alias("a")).where("node != a")
    tried = (
        first.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
        .join(sizes.select(F.col("node").alias("a"), F.col("m").alias("n")), "a")
        .join(sizes.select(F.col("node").alias("b"), "m"), "b")
        .where(similar_size).select("a", "b")
    )
    tried = stored(tried, "pairs")
    texts = signed.join(sizes, "node", "left_semi").dropDuplicates(["node"])
    source = documents.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    sets = stored(
        source.join(texts.select("text_hash", "node"), "text_hash").dropDuplicates(["node"])
        .select("node", shingles("text").alias("shingles")), "sets")
    joined = stored(connected_components(stored(_confirmed(tried, sets, percent), "links")), "components")

    placed = members.join(joined, "node", "left").select(
        "band", "node", "n", F.coalesce("root", "node").alias("root"))
    # Every two of up to three members have been compared with each other.
    apart = placed.groupBy("band").agg(
        F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("members")
    ).where("x != y and members > 3")
    placed = placed.join(apart.select("band"), "band", "left_semi")
    met = stored(_links_between_components(placed, sets, percent), "meeting-roots")
    later = stored(connected_components(met), "later-components").toDF("root", "last")

    grouped = (
        signed.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node")).join(later, "root", "left")
        .select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("last", "root").alias("group"))
    )
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "text_hash", "n_shingles", "group", F.coalesce("smallest", "doc_id").alias("component_id"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles; ``kept`` marks one of each."""
    ship_package(spark)
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    groups = near_duplicate_groups(documents, words=2)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.equal_null("doc_id", "component_id").alias("kept"))


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all columns.

    Documents without words are in no group and stay.
    """
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    first = near_duplicate_groups(documents, doc_id, text).where("group is not null")
    first = first.groupBy("group").agg(F.min(order).alias("first"))
    own_id, own_text = spare_names(documents, "own_id", "own_text")
    first = first.select(F.col("first.doc_id").alias(own_id), F.col("first.text_hash").alias(own_text))
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same = (F.xxhash64(text) == F.col(own_text)) & F.col(doc_id).eqNullSafe(F.col(own_id))
    kept = documents.where(worded).join(first, same).dropDuplicates([own_text, own_id])
    return kept.select(*documents.columns).union(documents.where(~worded))
