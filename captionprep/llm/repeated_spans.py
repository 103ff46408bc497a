"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus is one long sort, so the corpus is cut first, in a way
that keeps equal strings together.  Every 200-byte string has a mark: the smallest hash
among the short strings inside it.  Neighbouring strings mostly share their mark and form
a run.  Equal strings have equal marks, so only runs of one mark need comparing; most runs
have a mark of their own and are done.  Runs that are equal as a whole are found by their
hash.  The runs left over differ in part, and a suffix array over those of some marks finds
the equal strings: previous and next smaller positions in suffix order give the longest
match that starts before a position, and in the same way the longest that starts after it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.graph import spare_names, stored
from captionprep.llm.near_duplicates import _LETTERS, _mixed, _powers

LENGTH = 200
_SEED = 32  # bytes of the short strings whose hashes mark a longer one
BUCKET_BYTES = 2_000_000  # text under one suffix array
HOT_RUNS = 1_000  # different runs of one mark, beyond which its strings are compared by their hashes
BLOCK_STRINGS = 1_000_000  # hashes compared in one task

_RUN = "struct<mark:long,whole:long,start:int,n:int,inner:boolean>"
_RUN_TYPE = pa.struct([("mark", pa.int64()), ("whole", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                       ("inner", pa.bool_())])


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers[: len(data)], out=sums[1:])
    return sums, inverses


def _string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums, inverses = _prefix_sums(data)
    return _mixed((sums[ends] - sums[starts]) * inverses[starts])


def runs_of(text: bytes) -> dict[str, np.ndarray] | None:
    """Runs of ``LENGTH``-byte strings with one mark: mark, hash of the whole, first start, count.

    ``inner`` tells runs whose mark stands in the text more than once, so that strings of
    one run can be equal.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) < LENGTH:
        return None
    at = np.arange(len(data) - _SEED + 1)
    seeds = _string_hashes(data, at, at + _SEED)
    low, span, window = seeds, 1, LENGTH - _SEED + 1
    while span < window:
        step = min(span, window - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    starts = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    counts = np.diff(np.concatenate((starts, [len(low)])))
    whole = _string_hashes(data, starts, starts + counts + LENGTH - 1)
    seeds = np.sort(seeds)
    return {"mark": low[starts].astype(np.int64), "whole": whole.astype(np.int64), "start": starts, "n": counts,
            "inner": np.isin(low[starts], seeds[1:][seeds[1:] == seeds[:-1]])}


def _smaller_before(positions: np.ndarray) -> np.ndarray:
    """For each entry the index of the nearest smaller one before it, -1 if there is none."""
    found = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(found >= 0)
    while len(active):
        active = active[positions[found[active]] > positions[active]]
        found[active] = found[found[active]]
        active = active[found[active] >= 0]
    return found


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each start is at another start as well.

    The suffixes are sorted by their first ``length`` bytes: ranks of short strings make the
    ranks of strings twice as long.  In that order the nearest smaller position on either
    side of a suffix holds its longest match that starts earlier, and the nearest larger
    one its longest match that starts later.
    """
    if len(data) < length:
        return np.zeros(0, bool)
    span = min(8, length)
    ranks = np.zeros(len(data) - span + 1, np.uint64)
    for i in range(span):
        ranks = ranks << np.uint64(8) | data[i : i + len(ranks)]
    while True:
        order = np.argsort(ranks)
        steps = np.concatenate(([0], np.cumsum(np.diff(ranks[order]) != 0)))
        ranks = np.empty(len(order), np.int64)
        ranks[order] = steps
        if span == length:
            break
        step = min(span, length - span)
        ranks = ranks[:-step] * (steps[-1] + 1) + ranks[step:]
        span += step

    repeated = np.zeros(len(order), bool)
    for positions in (order, -order):
        before = _smaller_before(positions)
        after = len(order) - 1 - _smaller_before(positions[::-1])[::-1]
        for match, some in ((before, before >= 0), (after, after < len(order))):
            repeated[order[some]] |= steps[match[some]] == steps[some]
    return repeated


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _compare_runs(table: pa.Table) -> pa.Table:
    """The repeated starts of the runs of one bucket."""
    pieces = table["piece"].to_pylist()
    firsts = np.concatenate(([0], np.cumsum([len(p) + 1 for p in pieces])))
    repeated = repeated_starts(np.frombuffer(b"\xff".join(pieces), np.uint8), LENGTH)
    for end in firsts[1:-1]:  # no string reaches from one run into the next
        repeated[end - LENGTH : end] = False
    starts, ends = _stretches(repeated)
    own = np.searchsorted(firsts, starts, "right") - 1
    return pa.table({
        "text_hash": table["text_hash"].take(pa.array(own)),
        "start": pa.array((starts - firsts[own] + table["start"].to_numpy()[own]).astype(np.int32)),
        "n": pa.array((ends - starts).astype(np.int32)),
    })


def _stretches_of(texts: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Starts in several texts as rows of (text_hash, start, n), neighbouring ones together."""
    order = np.lexsort((starts, texts))
    texts, starts = texts[order], starts[order]
    new = np.flatnonzero(np.concatenate(([True], (texts[1:] != texts[:-1]) | (starts[1:] != starts[:-1] + 1))))
    if not len(texts):
        new = new[:0]
    return {"text_hash": texts[new], "start": starts[new].astype(np.int32),
            "n": np.diff(np.concatenate((new, [len(texts)]))).astype(np.int32)}


def _equal_hashes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of one string of each kind, and places of all strings that occur more than once."""
    order = np.argsort(strings)
    change = strings[order][1:] != strings[order][:-1]
    first, last = np.concatenate(([True], change)), np.concatenate((change, [True]))
    return order[first], order[~(first & last)]


def _repeated_by_hash(pieces: DataFrame) -> DataFrame:
    """Repeated strings of (text_hash, start, piece), as rows of (text_hash, start, n).

    Blocks of pieces are compared within themselves first.  Each block passes one string of
    each kind on, dealt out by hash, so a string in every document is still few rows.
    """
    n_parts = (pieces.agg(F.sum(F.length("piece") - (LENGTH - 1))).first()[0] or 0) // BLOCK_STRINGS + 1
    kind = "text_hash long, start int, n int"

    def within(table: pa.Table) -> pa.Table:
        strings, starts = [], []
        for piece, start in zip(table["piece"].to_pylist(), table["start"].to_pylist()):
            at = np.arange(len(piece) - LENGTH + 1)
            strings.append(_string_hashes(np.frombuffer(piece, np.uint8), at, at + LENGTH).astype(np.int64))
            starts.append(start + at)
        texts = np.repeat(table["text_hash"].to_numpy(), [len(x) for x in strings])
        strings, starts = np.concatenate(strings), np.concatenate(starts)
        single, repeated = _equal_hashes(strings)
        rows = [dict(zip(("text_hash", "start", "n"), row))
                for row in zip(*(c.tolist() for c in _stretches_of(texts[repeated], starts[repeated]).values()))]
        parts = strings[single] % n_parts
        for part in np.unique(parts):
            own = single[parts == part]
            rows.append({"part": int(part), "strings": strings[own].tobytes(), "texts": texts[own].tobytes(),
                         "starts": starts[own].astype(np.int64).tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([
            ("text_hash", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("part", pa.int64()),
            ("strings", pa.binary()), ("texts", pa.binary()), ("starts", pa.binary())]))

    def between(table: pa.Table) -> pa.Table:
        strings, texts, starts = (
            np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("strings", "texts", "starts"))
        _, repeated = _equal_hashes(strings)
        return pa.table(_stretches_of(texts[repeated], starts[repeated]))

    block = F.pmod(F.xxhash64("text_hash", "start"), F.lit(n_parts))
    found = stored(pieces.select("text_hash", "start", "piece").groupBy(block).applyInArrow(
        within, f"{kind}, part long, strings binary, texts binary, starts binary"), "strings")
    others = found.where("part is not null").groupBy("part").applyInArrow(between, kind)
    return found.where("part is null").select("text_hash", "start", "n").union(others)


def repeated_strings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Rows of (text_hash, start, n): ``n`` neighbouring starts of repeated strings in a text.

    Starts are byte offsets in UTF-8.  Strings are compared within and across documents, and
    never reach from one into the next.  Texts that repeat are given once.
    """

    @F.arrow_udf(f"array<{_RUN}>")
    def runs(texts: pa.Array) -> pa.Array:
        found = [runs_of((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in texts]
        ends = np.cumsum([0] + [len(r["mark"]) if r else 0 for r in found]).astype(np.int32)
        some = [r for r in found if r]
        columns = [pa.array(np.concatenate([r[f.name] for r in some]) if some else [], f.type, safe=False)
                   for f in _RUN_TYPE]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(_RUN_TYPE)))

    texts = documents.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    cut = stored(texts.select("text_hash", F.inline(runs("text"))), "runs")
    marks = cut.groupBy("mark").agg(
        F.count("*").alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high"),
        F.max("inner").alias("inner")).where("times > 1 or inner")
    marks = marks.selectExpr("mark", "low = high and times > 1 as same")
    shared = stored(cut.drop("inner").join(marks, "mark"), "shared")
    equal = shared.where("same").select("text_hash", "start", "n")

    mixed = shared.where("not same").drop("same")
    kinds = stored(mixed.groupBy("mark", "whole").agg(
        F.count("*").alias("times"), F.min("text_hash").alias("text_hash")), "kinds")
    equal = equal.union(
        mixed.join(kinds.where("times > 1").select("mark", "whole"), ["mark", "whole"])
        .select("text_hash", "start", "n"))
    # Marks with a run that occurs once: it may still share strings with the others.
    open_marks = kinds.groupBy("mark").agg(F.count("*").alias("kinds"), F.min("times").alias("least"))
    open_marks = open_marks.where("least = 1").select("mark", (F.col("kinds") > HOT_RUNS).alias("hot"))
    wanted = (
        mixed.join(kinds.drop("times"), ["mark", "whole", "text_hash"]).join(open_marks, "mark")
        .groupBy("mark", "whole", "text_hash", "hot").agg(F.min("start").alias("start"), F.max("n").alias("n"))
        .groupBy("text_hash").agg(F.collect_list(F.struct("mark", "hot", "start", "n")).alias("wanted"))
    )

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found = []
        for t, wanted in zip(texts, lists):
            data = t.as_py().encode("utf-8", "surrogatepass")
            found.append([data[r["start"] : r["start"] + r["n"] + LENGTH - 1] for r in wanted.as_py()])
        return pa.array(found, pa.list_(pa.binary()))

    held = texts.join(wanted, "text_hash").dropDuplicates(["text_hash"])
    held = held.select("text_hash", F.inline(F.arrays_zip("wanted", pieces("text", "wanted").alias("piece"))))
    held = stored(held.select("text_hash", "wanted.*", "piece"), "pieces")
    size = held.where("not hot").agg(F.sum(F.length("piece"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("mark"), F.lit(size // BUCKET_BYTES + 1)).alias("bucket")
    compared = held.where("not hot").groupBy(bucket).applyInArrow(
        _compare_runs, "text_hash long, start int, n int")

    return equal.union(compared).union(_repeated_by_hash(held.where("hot"))).distinct()


def without_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``repeats``: the rest of each text as bytes, its length before, and what was cut.

    Every byte covered by a 200-byte string that also starts elsewhere is cut, in all the
    places where the string occurs.  A NULL text counts as empty.  The rest is bytes, since
    a cut can split a character.  A column named ``repeats`` is replaced.
    """

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,rest:binary>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for t, spans in zip(texts, lists):
            data = np.frombuffer((t.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid and len(data):
                starts, counts = (spans.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(depth, starts, 1)
                np.add.at(depth, starts + counts + LENGTH - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": len(_stretches(gone)[0]),
                         "rest": data[~gone].tobytes()})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                         ("n_spans", pa.int64()), ("rest", pa.binary())]))

    own_text, spans = spare_names(documents, "own_text", "spans")
    found = repeated_strings(documents, text).groupBy(F.col("text_hash").alias(own_text)).agg(
        F.collect_list(F.struct("start", "n")).alias(spans))
    joined = documents.join(found, F.xxhash64(text) == F.col(own_text), "left")
    return joined.withColumn("repeats", cut(text, spans)).drop(own_text, spans)


def cut_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated strings: sizes, spans and a digest."""
    ship_package(spark)
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet")).select("doc_id", "text")
    found = without_repeats(documents)
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                        F.sha2("repeats.rest", 256).alias("kept_sha256"))
