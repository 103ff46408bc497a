"""Spelling variants in a corpus: words that differ by one letter, by automaton composition.

An acceptor of the vocabulary, a transducer that inserts, deletes or replaces one letter, and
the acceptor once more make a machine that accepts just the pairs of words one edit apart.
Walking its paths finds them without looking at any other pair.

The machine is dealt out by initial state.  Words are cut into pieces, and two words one edit
apart differ in a single piece.  All around that piece is the same in both: it names the state
from which the two go on.  So a word is sent to one state for each of its pieces, and there
only the pieces have to be spelled.  A state holds few words however large the corpus is, and
a word of any length is handled piece by piece.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.graph import stored

SHORTEST = 6  # code points of a word
RAREST = 5  # occurrences of a word
RATIO = 5  # how many times more frequent than a variant its usual form is
SLIP = 199  # one in so many runs loses a letter, as if mistyped

_PIECE = 12  # letters of a piece at most; a word has two pieces at least
_COUNTED = 400_000  # different words that a task counts before it passes them on
_STATES = 200_000  # that a task keeps


class Acceptor:
    """Minimised acceptors of sets of words; equal states are kept once, whatever set they are from.

    A state is the number of whether a word may end there and which letters lead on to where.
    """

    def __init__(self):
        self._numbers: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self.ends: list[bool] = []
        self.arcs: list[dict[str, int]] = []

    def state(self, words: list[str]) -> int:
        """The initial state for words that are sorted and all different."""
        end = bool(words) and not words[0]
        arcs = {c: self.state([w[1:] for w in same]) for c, same in groupby(words[end:], itemgetter(0))}
        number = self._numbers.setdefault((end, *arcs.items()), len(self.ends))
        if number == len(self.ends):
            self.ends.append(end)
            self.arcs.append(arcs)
        return number

    def common(self, a: int, b: int) -> list[str]:
        """The words that are accepted from both states."""
        found = self._common.get((a, b))
        if found is None:
            ours, theirs = self.arcs[a], self.arcs[b]
            found = [""] if self.ends[a] and self.ends[b] else []
            for c in ours.keys() & theirs.keys():
                found += [c + rest for rest in self.common(ours[c], theirs[c])]
            self._common[a, b] = found
        return found

    def one_edit(
        self, a: int, b: int, following: str = "", first: bool = True, begun: str = ""
    ) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``a`` and one from ``b`` that has one letter replaced or one more.

        Where a letter can be put in at several places to the same effect, the last one
        counts.  It may lie behind the piece, before the letter ``following``; and what is put
        in at the very beginning belongs to the piece before, unless this is the ``first``.
        """
        ours, theirs = self.arcs[a], self.arcs[b]
        for d, after in theirs.items():
            if begun or first:
                for rest in self.common(a, after):
                    if (rest or following)[:1] != d:
                        yield begun + rest, begun + d + rest
            for c, own in ours.items():
                if c == d:
                    yield from self.one_edit(own, after, following, first, begun + c)
                else:
                    for rest in self.common(own, after):
                        yield begun + c + rest, begun + d + rest


def initial_states(word: str) -> Iterator[tuple[bytes, str, str, bool, bool]]:
    """(state, piece, letter after it, first piece, whole) for each piece of a word.

    The shorter of two words decides where both are cut, so every word is cut as one of its
    own length and as one with a letter too many; ``whole`` tells the first from the second.
    """
    for extra in range(min(2, len(word) + 1)):
        length = len(word) - extra
        n = max(2, -(-length // _PIECE))
        cuts = [i * length // n for i in range(n + 1)]
        digest, behind = xxhash.xxh3_128(), [b""] * n
        for i in reversed(range(n)):
            behind[i] = digest.digest()
            digest.update(word[cuts[i] + extra : cuts[i + 1] + extra][::-1].encode())
        before = xxhash.xxh3_128(b"%d " % length)
        for i in range(n):
            end = cuts[i + 1] + extra
            state = xxhash.xxh3_128_digest(b"%d %b%b" % (i, before.digest(), behind[i]))
            yield state, word[cuts[i] : end], word[end : end + 1], i == 0, not extra
            before.update(word[cuts[i] : cuts[i + 1]].encode())


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (a, b) and (b, a) of the ids of all words one edit apart.

    ``vocabulary`` has a ``word`` and its ``word_id``, any binary value.  Its words must be
    different; a NULL has no near word.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = ((w, i) for w, i in zip(*(c.to_pylist() for c in batch.columns)) if w is not None)
            rows = ((*state, word_id) for word, word_id in words for state in initial_states(word))
            while part := list(islice(rows, 50_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
        machine = Acceptor()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, same in groupby(rows, itemgetter(0)):
            same = list(same)
            whole = {row[1]: row[5] for row in same if row[4]}
            if len(same) == 1 or not whole:
                continue
            longer = {row[1]: row[5] for row in same if not row[4]}
            if len(machine.ends) > _STATES:
                machine = Acceptor()
            start, other = machine.state(sorted(whole)), machine.state(sorted(whole | longer))
            for a, b in machine.one_edit(start, other, *same[0][2:4]):
                if len(a) == len(b):  # comes up from both sides
                    yield whole[a], whole[b]
                else:
                    yield whole[a], longer[b]
                    yield longer[b], whole[a]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pairs(batches)
        while part := list(islice(found, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*part)], ["a", "b"])

    names = ["state", "piece", "following", "first", "whole", "word_id"]
    dealt = vocabulary.select("word", "word_id").mapInArrow(
        deal, "state binary, piece string, following string, first boolean, whole boolean, word_id binary")
    return dealt.repartition("state").sortWithinPartitions("state").mapInArrow(compose, "a binary, b binary")


def word_counts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How often each word of ``SHORTEST`` letters or more occurs: ``word`` and ``n``.

    Words are runs of Latin letters, in lower case as far as they are ASCII.  Some runs lose a
    letter first, as a typist would; which ones follows from the document's id and the run.
    NULL texts have no words, a NULL id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, counts = re.compile("[a-zÀ-ÿ]{%d,}" % SHORTEST), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for key, value in zip(*batch.columns):
                if not value.is_valid:
                    continue
                start = zlib.crc32(f"{key.as_py() or ''}:".encode() if key.is_valid else b":")
                runs = Counter(run.findall(value.as_py().encode().lower().decode()))
                slipped = [w for w in runs if zlib.crc32(w.encode(), start) % SLIP == 0]
                for word in slipped:
                    at = zlib.crc32(word.encode(), start) % len(word)
                    n, word = runs.pop(word), word[:at] + word[at + 1 :]
                    if len(word) >= SHORTEST:
                        counts[word] += n
                counts.update(runs)
                if len(counts) > _COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    rows = documents.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where a chain of (word, form) ends.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left"), "forms")
        if further.where("next IS NOT NULL").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_forms(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual form of every word of a vocabulary of ``word`` and ``n``, its occurrences.

    Adds ``n_near``, the number of words one edit away; ``form``, the most frequent of them (of
    several the first in code-point order) if it occurs ``ratio`` times as often at least, with
    its count ``form_n``; and ``root``, where the forms lead in the end.  A word without a form
    is its own root.  The words must be different and not NULL; ``ratio`` is above 1.
    """
    ship_package(vocabulary.sparkSession)
    words = stored(vocabulary.select("word", "n", F.unhex(F.md5("word")).alias("word_id")), "vocabulary")
    others = words.select(F.col("word_id").alias("b"), F.struct((-F.col("n")).alias("n"), "word").alias("other"))
    near = near_words(words).join(others, "b").groupBy(F.col("a").alias("word_id")).agg(
        F.count("b").alias("n_near"), F.min("other").alias("other"))
    is_form = -F.col("other.n") >= F.col("n") * ratio
    found = stored(words.join(near, "word_id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("other.word")).alias("form"), F.when(is_form, -F.col("other.n")).alias("form_n"),
    ), "near-words")
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents that occur often enough, each with the form it is a variant of."""
    ship_package(spark)
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    return spelling_forms(word_counts(documents).where(F.col("n") >= RAREST))
