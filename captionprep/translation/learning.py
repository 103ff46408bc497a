"""Word translations learned from translated texts."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionprep.config import ship_package, work_root
from captionprep.functions.text import pieces

WORD = ["LANGUAGE", "word"]
BLOCK = {"LANGUAGE": pa.string(), "shared": pa.string(), "part": pa.int64()}
BLOCK_PAIRS = 6_000_000  # pairs of words that a task holds at once, about 50 bytes each


def _words(column: str):
    return F.filter(pieces(column), lambda piece: piece != "")


def _placed(corpus: DataFrame, block_pairs: int) -> DataFrame:
    """Every different text once in each block that has some of its English words, with those words.

    An English word's pairs lie in one block of its language, so that only the words' totals
    have to be exchanged between blocks.  A word with too many pairs for that is ``shared`` by
    several blocks that hold nothing else.  ``first`` marks one of a text's rows.
    """
    rows = corpus.select("LANGUAGE", "TEXT", "ENG_TEXT").dropna()
    sizes = rows.select(
        "LANGUAGE", F.size(_words("TEXT")).alias("n"), F.explode(F.array_distinct(_words("ENG_TEXT"))).alias("english")
    ).groupBy("LANGUAGE", "english").agg(F.sum("n").alias("n"))
    n_parts = F.when(F.col("n") > block_pairs / 2, F.ceil(F.col("n") * 2 / block_pairs))
    languages = sizes.withColumn("parts", n_parts).groupBy("LANGUAGE").agg(
        F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col("parts").isNull(), F.col("n"))) / block_pairs)).alias("n_blocks"),
        F.map_from_entries(F.collect_list(F.when(F.col("parts").isNotNull(), F.struct("english", "parts")))).alias("split"))

    def place(english):
        parts = F.try_element_at("split", english)
        return F.when(parts.isNull(), F.struct(F.lit("").alias("shared"), F.pmod(F.xxhash64(english), "n_blocks").alias("part"))
                      ).otherwise(F.struct(english.alias("shared"), F.pmod(F.xxhash64("TEXT", "ENG_TEXT"), parts).alias("part")))

    words = F.transform(_words("ENG_TEXT"), lambda e: F.struct(e.alias("english"), place(e).alias("place")))
    nowhere = F.array(F.struct(F.lit("").alias("shared"), F.lit(0).cast("long").alias("part")))
    places = F.array_distinct("words.place")
    return rows.distinct().join(F.broadcast(languages), "LANGUAGE").select("LANGUAGE", "TEXT", words.alias("words")).select(
        "LANGUAGE", "TEXT", "words", F.posexplode(F.when(F.size("words") > 0, places).otherwise(nowhere)).alias("i", "place")
    ).select("LANGUAGE", "place.*", (F.col("i") == 0).alias("first"), "TEXT",
             F.array_join(F.filter("words", lambda word: word.place == F.col("place")).english, " ").alias("ENG_TEXT"))


def _counted(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Different words, and for each word of each text the text's number, the word's and its occurrences."""
    lists = pc.split_pattern(texts.combine_chunks(), " ")
    rows, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.not_equal(words, "")
    coded = words.filter(filled).dictionary_encode()
    n = max(1, len(coded.dictionary))
    keys, counts = np.unique(rows.filter(filled).to_numpy().astype(np.int64) * n + coded.indices.to_numpy(), return_counts=True)
    return coded.dictionary, (keys // n).astype(np.int32), (keys % n).astype(np.int32), counts.astype(np.int32)


def _block(key: tuple, texts: pa.Table) -> pa.Table:
    """The texts of a block as numbers of words, in one row."""
    words, *source = _counted(texts["TEXT"])
    english, *target = _counted(texts["ENG_TEXT"])
    first = texts["first"].to_numpy()[source[0]]
    packed = io.BytesIO()
    np.savez(packed, *source, *target)
    return pa.table({
        **{name: [value.as_py()] for name, value in zip(BLOCK, key)},
        "words": pa.array([words.to_pylist()], pa.list_(pa.string())),
        "english": pa.array([english.to_pylist()], pa.list_(pa.string())),
        "n_rows": [np.bincount(source[1][first], minlength=len(words))],
        "texts": [pa.compress(packed.getvalue(), "zstd", asbytes=True)]})


class _Pairs:
    """All pairs of a word and an English word in the texts of a block."""

    def __init__(self, row: dict):
        with pa.CompressedInputStream(pa.BufferReader(row["texts"]), "zstd") as packed:
            texts, word, n_word, english_texts, english, n_english = np.load(io.BytesIO(packed.read())).values()
        n_texts = 1 + max(texts.max(initial=0), english_texts.max(initial=0))
        sizes = np.bincount(texts, minlength=n_texts)
        paired = sizes[english_texts] > 0
        english_texts, english, self._n_english = english_texts[paired], english[paired], n_english[paired]
        n = sizes[english_texts]
        self._of = np.repeat(np.arange(len(n), dtype=np.int32), n)
        at = np.arange(len(self._of)) - np.repeat(np.cumsum(n) - n - (np.cumsum(sizes) - sizes)[english_texts], n)
        self._n_word = n_word[at]
        n_words = max(1, len(row["words"]))
        pairs = pa.array(english[self._of].astype(np.int64) * n_words + word[at]).dictionary_encode()
        self._pair, different = pairs.indices.to_numpy(), pairs.dictionary.to_numpy()
        self.word, self.english = different % n_words, different // n_words

    def received(self, likely: np.ndarray) -> np.ndarray:
        """What each pair's word receives, if the English words share themselves out by ``likely``."""
        weight = likely[self._pair] * self._n_word
        whole = np.bincount(self._of, weight, len(self._n_english))
        weight *= (self._n_english / whole)[self._of]
        return np.bincount(self._pair, weight, len(self.word))


def learn_lexicon(
    corpus: DataFrame, rounds: int = 5, min_probability: float = 0.55, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """How each word is rendered: LANGUAGE, word, english, probability and n_rows.

    ``corpus`` has LANGUAGE, TEXT and ENG_TEXT; equal rows count once, rows with a NULL not at
    all.  In each round every English word shares itself out among the words of its caption, in
    proportion to how likely each was to be rendered so; what a word received makes the next
    likelihoods.  Renderings above ``min_probability`` stay, at most one for each word.

    The pairs of words are never stored.  Blocks of texts make theirs anew in each round and
    repeat the rounds before it, for which they need no more than each word's totals.
    """
    ship_package(corpus.sparkSession)
    work_root(corpus.sparkSession)
    block = "LANGUAGE string, shared string, part long"
    blocks = _placed(corpus, block_pairs).groupBy(*BLOCK).applyInArrow(
        _block, f"{block}, words array<string>, english array<string>, n_rows array<long>, texts binary"
    ).checkpoint()

    def likelihoods(texts: pa.Table, totals: pa.Table) -> tuple[dict, _Pairs, np.ndarray, np.ndarray]:
        """The block, its pairs, their likelihoods after the rounds in ``totals``, and these totals by word."""
        row = texts.to_pylist()[0]
        pairs = _Pairs(row)
        likely, n = np.ones(len(pairs.word)), len(row["words"])
        past = np.empty((n, 0))
        if len(totals):
            order = pc.index_in(pa.array(row["words"], pa.string()), totals["word"].combine_chunks()).to_numpy()
            past = np.array(totals["past"].to_pylist(), float).reshape(n, -1)[order]
        for total in past.T:
            likely = total[pairs.word] if row["shared"] else pairs.received(likely) / total[pairs.word]
        return row, pairs, likely, past

    def share_out(texts: pa.Table, totals: pa.Table) -> pa.Table:
        row, pairs, likely, past = likelihoods(texts, totals)
        n = len(row["words"])
        return pa.table({
            **{name: pa.array([row[name]] * n, kind) for name, kind in BLOCK.items()}, "word": pa.array(row["words"], pa.string()),
            "received": np.bincount(pairs.word, pairs.received(likely), n).astype(float),
            "past": pa.array(past.tolist(), pa.list_(pa.float64()))})

    def renderings(texts: pa.Table, totals: pa.Table) -> pa.Table:
        row, pairs, likely, _ = likelihoods(texts, totals)
        found = np.flatnonzero(likely > min_probability)
        return pa.table({
            "LANGUAGE": pa.array([row["LANGUAGE"]] * len(found), pa.string()),
            "word": pa.array([row["words"][i] for i in pairs.word[found]], pa.string()),
            "english": pa.array([row["english"][i] for i in pairs.english[found]], pa.string()),
            "probability": likely[found]})

    def with_texts(totals: DataFrame):
        return blocks.toDF(*blocks.columns).groupBy(*BLOCK).cogroup(totals.groupBy(*BLOCK))

    schema = f"{block}, word string, received double, past array<double>"
    totals = corpus.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        # A shared word's blocks get its likelihoods, as none of them could tell these from its own texts.
        totals = with_texts(totals).applyInArrow(share_out, schema).withColumn(
            "total", F.expr("sum(received) OVER (PARTITION BY LANGUAGE, word)")).withColumn(
            "own", F.expr("sum(received) OVER (PARTITION BY LANGUAGE, word, shared)")).withColumn(
            "past", F.array_append("past", F.when(F.col("shared") == "", F.col("total")).otherwise(F.col("own") / F.col("total")))
        ).drop("total", "own")
    found = with_texts(totals).applyInArrow(renderings, "LANGUAGE string, word string, english string, probability double")
    rows = blocks.select("LANGUAGE", F.explode(F.arrays_zip("words", "n_rows")).alias("w")).groupBy(
        "LANGUAGE", F.col("w.words").alias("word")).agg(F.sum("w.n_rows").alias("n_rows"))
    return found.distinct().join(rows, WORD).select(*WORD, "english", "probability", "n_rows")
