"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizations are reduced to the byte offsets at which their tokens end.  Where both have
an end, the text falls into groups that cover the same bytes.  Over long stretches the two
agree token by token, and their ends then lie on one diagonal: the same distance apart in both
lists.  Such a stretch is probed in doubling steps and jumped over; where it breaks off, the
few tokens up to the next common end are walked one by one, and a new diagonal begins.

How often two tokens end together in the whole corpus tells how well one stands for the other,
for instance to start a new vocabulary's embeddings from those of an old one.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.graph import stored
from captionprep.llm.pieces import SPACE, read_model, vocabulary
from captionprep.llm.tokens import words_of
from captionprep.llm.worker_memory import kept_between_tasks

# How the byte-level tokenizer splits a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ALIGNED = 1_000_000  # characters of text that are aligned together
_BLOCK = 16_000_000  # characters of text whose links are looked up together
_KNOWN = 350_000  # words that a Python worker keeps
_IDS = 1 << 16  # more than either vocabulary has

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary, block long"


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Ids of a byte-level tokenizer by the bytes of each token, special tokens left out.

    Its file writes bytes that are no visible Latin-1 characters as characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in json.loads(tokenizer_json)["model"]["vocab"].items()
            if all(c in byte_of for c in token)}


class BothTokenizers:
    """Ids of both tokenizers for texts with a space before them, word by word."""

    def __init__(self, tokenizer_json: str, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        ranks = byte_vocabulary(tokenizer_json)
        special = json.loads(tokenizer_json).get("added_tokens", [])
        ranks = {token: i for token, i in ranks.items() if i not in {t["id"] for t in special}}
        self._a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=model)
        vocab = vocabulary(model)
        self._space = [vocab.ids[SPACE]]
        pieces = [piece.replace(SPACE, " ").encode() for piece in vocab.pieces]
        pieces[vocab.first_byte : vocab.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.tokens = {i: token for token, i in ranks.items()}, dict(enumerate(pieces))
        self.widths = [np.zeros(_IDS, np.uint32) for _ in "ab"]
        for widths, tokens in zip(self.widths, self.tokens):
            widths[list(tokens)] = [len(token) for token in tokens.values()]
        self._known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self._changed: set[str] = set()  # words that are not given back as they are

    def _learn(self, words: list[str]) -> None:
        # A word begins with a space, which the second tokenizer adds by itself, but for the
        # last space of a text.
        both = ([self._a.encode_ordinary(word) for word in words],
                [self._space if word == " " else ids
                 for word, ids in zip(words, self._b.encode([w[1:] for w in words], num_threads=1))])
        for found, tokens, known in zip(both, self.tokens, self._known):
            ids = array("H", chain.from_iterable(found))
            if b"".join(map(tokens.__getitem__, ids)) != "".join(words).encode():
                self._changed |= {word for word, own in zip(words, found)
                                  if b"".join([tokens[i] for i in own]) != word.encode()}
            ends, ids = [0, *accumulate(len(x) * 2 for x in found)], ids.tobytes()
            known.update(zip(words, [ids[start:end] for start, end in pairwise(ends)]))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of each text as 16-bit integers; none if one of the tokenizers does not give its bytes back."""
        cut = [words_of(" " + text) if text else [] for text in texts]
        a, b = self._known
        new = set(chain.from_iterable(cut)).difference(a)
        if len(a) + len(new) > _KNOWN:
            a.clear(), b.clear(), self._changed.clear()
            new = set(chain.from_iterable(cut))
        self._learn(list(new))
        for words in cut:
            if self._changed and not self._changed.isdisjoint(words):
                words = []
            yield b"".join(map(a.__getitem__, words)), b"".join(map(b.__getitem__, words))


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two strictly ascending lists of offsets hold the same value: positions in both."""
    # Endings that differ stop every comparison.
    a, b = (np.append(x, last).astype("<u4") for x, last in ((a, 0xFFFFFFFF), (b, 0xFFFFFFFE)))
    ours, theirs, a, b = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    n, m, i, j, runs = len(a) - 1, len(b) - 1, 0, 0, []
    while i < n and j < m:
        if a[i] < b[j]:
            i += 1
        elif a[i] > b[j]:
            j += 1
        else:
            start, first, step = i, j, 1
            i, j = i + 1, j + 1
            while a[i] == b[j] and ours[4 * i : 4 * (i + step)] == theirs[4 * j : 4 * (j + step)]:
                i, j, step = i + step, j + step, step * 2
            while step > 1:  # the last step went too far: find the end of the stretch within it
                step //= 2
                if ours[4 * i : 4 * (i + step)] == theirs[4 * j : 4 * (j + step)]:
                    i, j = i + step, j + step
            runs += start, first, i - start
    starts, others, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(starts, lengths) + within, np.repeat(others, lengths) + within


@kept_between_tasks
def _written() -> list[bytes]:
    """Every id with what follows it: a comma, a bar or a semicolon."""
    return [b"%d%b" % (i, mark) for mark in (b",", b"|", b";") for i in range(_IDS)]


def align(encoded: list[tuple[bytes, bytes]], widths: list[np.ndarray]) -> Iterator[tuple[int, int, int, str, bytes]]:
    """For each pair of ids: tokens of both, groups, the groups written out, and linked ids.

    The groups are written as ``a1,a2|b1;a3|b2,b3``.  A link is a pair of tokens that end
    together, 32 bits with the first tokenizer's id in the upper half.
    """
    a, b = (np.frombuffer(b"".join(side), "<u2") for side in zip(*encoded))
    at_a, at_b = common_ends(*(np.cumsum(w[ids], dtype=np.uint32) for w, ids in zip(widths, (a, b))))
    links = a[at_a].astype("<u4") << 16 | b[at_b]
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[at_a], last_b[at_b] = 1, 1
    # Tokens in the order in which they are written, group by group.
    behind_b, behind_a = np.append(0, at_b + 1), np.append(at_a + 1, len(a))
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + behind_b[np.cumsum(last_a) - last_a]] = a + _IDS * last_a
    order[np.arange(len(b)) + behind_a[np.cumsum(last_b) - last_b]] = b + 2 * _IDS * last_b
    written = list(map(_written().__getitem__, order.tolist()))
    n_a, n_b = (np.array([len(x) // 2 for x in side]) for side in zip(*encoded))
    ends, groups = np.cumsum(n_a + n_b), np.searchsorted(at_a, np.cumsum(n_a)).tolist()
    token, group = 0, 0
    for ours, theirs, end, last in zip(n_a.tolist(), n_b.tolist(), ends.tolist(), groups):
        text = b"".join(written[token:end])[:-1].decode()
        yield ours, theirs, last - group, text, links[group:last].tobytes()
        token, group = end, last


@kept_between_tasks
def _tokenizers(tokenizer_json: str, model: bytes) -> BothTokenizers:
    return BothTokenizers(tokenizer_json, model)


def align_texts(
    documents: DataFrame, tokenizer_json: str, model: bytes, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The tokens of both tokenizers for every document, aligned; see ``align`` for the columns.

    ``block`` numbers stretches of documents of a bounded size together.  NULL and empty texts
    have no tokens, and neither have texts that a tokenizer would not give back as they are.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, first, done = _tokenizers(tokenizer_json, model), TaskContext.get().partitionId() << 32, 0
        rows = ((i, t.as_py() or "") for batch in batches for i, t in zip(batch.column(0).to_pylist(), batch.column(1)))
        while True:
            ids, texts, size = [], [], 0
            for key, value in rows:
                ids.append(key)
                texts.append(value)
                size += len(value)
                if size >= _ALIGNED:
                    break
            if not ids:
                return
            found = zip(*align(list(both.encode(texts)), both.widths))
            block = np.full(len(ids), first + done // _BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(column) for column in found), pa.array(block)], names)
            done += size

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "block"]
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(aligned, ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds to aligned documents how common their links are in all of them.

    ``count_sum`` adds up the counts of a document's links, each that of its two ids;
    ``n_best`` is the number of links with the highest count that their second id has, ties
    included.  The counts are brought to each block of documents, so a pair that is in all
    documents moves once per block only.  ``aligned`` must be a stored table, since the blocks
    of a second run may differ.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks).tolist():
                links = batch.column(1).filter(pa.array(blocks == block)).to_pylist()
                pairs, n = np.unique(np.frombuffer(b"".join(links), "<u4"), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), block)), pa.array(pairs.astype(np.int64)), pa.array(n)],
                    ["block", "link", "n"])

    def looked_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("link")
        known, n, best = (counts[c].to_numpy() for c in ("link", "n", "best"))
        links = documents["links"].to_pylist()
        place = np.searchsorted(known, np.frombuffer(b"".join(links), "<u4"))
        starts = np.cumsum([0] + [len(x) // 4 for x in links])
        for name, values in (("n_best", best), ("count_sum", n)):
            total = np.append(0, np.cumsum(values[place], dtype=np.int64))[starts]
            documents = documents.append_column(name, pa.array(np.diff(total)))
        return documents.drop_columns(["links", "block"])

    links = stored(aligned.select("block", "links").mapInArrow(counted, "block long, link long, n long"), "links")
    b = F.col("link").bitwiseAND(_IDS - 1)
    totals = links.groupBy("link").agg(F.sum("n").alias("n"))
    best = (F.col("n") == F.max("n").over(Window.partitionBy(b))).cast("long")
    totals = totals.select("link", "n", best.alias("best"))
    answers = links.select("block", "link").join(totals, "link").select("block", "link", "n", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "block")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(looked_up, schema)


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    aligned = align_texts(documents, tokenizer_json, read_model(folder))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.withColumn("groups", digest), "aligned")
    return with_link_counts(kept).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
