"""Token counts of texts under a unigram model, shared along a trie of words.

The best segmentation of a word under a unigram model is found character by character:
the best way to reach a position extends the best way to reach an earlier one by one
piece.  Words that begin alike share these steps.  Every distinct word is inserted in a
trie whose nodes hold the score and token count of the best way to reach them, so each
shared beginning is worked out once, and a word's count is that of its last node.
"""

from __future__ import annotations

import math
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.pieces import SPACE, read_model, vocabulary
from captionprep.llm.worker_memory import kept_between_tasks

MAX_NODES = 1_000_000  # of a worker's trie; what a full one lacks is worked out when it comes


class WordCounts(dict):
    """Token count of each word, worked out when a word is first asked for."""

    def __init__(self, log_probability: dict[str, float], max_nodes: int = MAX_NODES):
        super().__init__()
        # Every ending of a piece; those that are no pieces themselves have no score.
        self._endings = {p[i:]: None for p in log_probability for i in range(len(p))}
        self._endings.update(log_probability)
        self._byte = min(log_probability.values(), default=0.0) - 10.0
        self._max_nodes = max_nodes
        self._children: dict[int, int] = {}  # by node and character
        self._scores, self._counts = array("d", [0.0]), array("i", [0])  # by node

    def _extend(self, text: str, scores: list[float], counts: list[int]) -> tuple[float, int]:
        """Score and tokens of the best way to the end of ``text``, given those to its beginnings.

        Of equal scores, the one with fewer tokens.
        """
        end = len(text)
        width = len(text[-1].encode("utf-8", "surrogatepass"))
        best, tokens = scores[-1] + width * self._byte, counts[-1] + width  # a character by its bytes
        for start in range(end - 1, -1, -1):
            piece = text[start:]
            if piece not in self._endings:
                break
            own = self._endings[piece]
            if own is not None:
                score = scores[start] + own
                if score > best or score == best and counts[start] < tokens:
                    best, tokens = score, counts[start] + 1
        return best, tokens

    def __missing__(self, word: str) -> int:
        text, node, scores, counts = SPACE + word, 0, [0.0], [0]
        for end, character in enumerate(text, 1):
            edge = node << 21 | ord(character)
            node = self._children.get(edge, -1) if node >= 0 else -1
            if node >= 0:
                scores.append(self._scores[node])
                counts.append(self._counts[node])
                continue
            score, count = self._extend(text[max(0, end - 64) : end], scores[-64:], counts[-64:])
            scores.append(score)
            counts.append(count)
            if len(self._scores) < self._max_nodes and edge >= 0:
                node = self._children[edge] = len(self._scores)
                self._scores.append(score)
                self._counts.append(count)
        if node >= 0:
            self[word] = counts[-1]
        return counts[-1]


def zipf_log_probability(ids: dict[str, int]) -> dict[str, float]:
    """Log-probabilities of pieces whose ids run from frequent to rare, by Zipf's law."""
    total = math.log(sum(1.0 / (i + 1) for i in ids.values()) or 1.0)
    return {piece: -math.log(i + 1) - total for piece, i in ids.items()}


@kept_between_tasks
def _word_counts(model: bytes) -> WordCounts:
    return WordCounts(zipf_log_probability(vocabulary(model).ids))


def token_count(text, model: bytes) -> Column:
    """Struct of ``n_words`` and ``n_tokens`` of a text under the model's vocabulary.

    Every single space begins a new word, and so does the text.  A NULL or empty text has
    no words and no tokens.  Characters outside the vocabulary count one token per byte.
    """

    @F.arrow_udf("struct<n_words:long,n_tokens:long>")
    def counted(texts: pa.Array) -> pa.Array:
        counts, words, tokens = _word_counts(model), [], []
        for value in texts:
            parts = value.as_py().split(" ") if value.is_valid and value.as_py() else []
            words.append(len(parts))
            tokens.append(sum(map(counts.__getitem__, parts)))
        return pa.StructArray.from_arrays(
            [pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return counted(F.col(text) if isinstance(text, str) else text)


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document, to budget a training run before encoding."""
    ship_package(spark)
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    counts = token_count("text", read_model(tokenizer_dir)).alias("counts")
    return documents.select("doc_id", counts).select("doc_id", "counts.n_words", "counts.n_tokens")
