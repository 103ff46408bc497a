"""SentencePiece encoding with seeded merge-dropout, and decoding.

A BPE encoder merges neighbouring pieces, best merge first, from an agenda of candidates.
With dropout some candidates are skipped when their turn comes, so one word is cut in
several ways and a model trained on them learns how pieces are made up.  A hash of the seed
and the text starts the draws, and every word of the text has its own: the same seed gives
the same ids on every run and machine, and a word is cut anew wherever it occurs.

Most words skip nothing and take their plain cut, which is kept by word.  All others of a
group of texts are cut together, one turn of all agendas at a time.
"""

from __future__ import annotations

import heapq
import random
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package
from captionprep.llm.pieces import SPACE, Vocabulary, read_model, vocabulary
from captionprep.llm.worker_memory import kept_between_tasks

DROPOUT = 0.1
CACHED_WORDS = 300_000  # with their plain cuts, in each Python worker
KEPT_WORDS = 200_000  # of these, the first ones; the others make room for new words

_WORDS = re.compile(r" *[^ ]+| +$")
_DIGITS = 16  # binary digits of the dropout that count
_DRAWN = 64  # candidates of a word that are drawn for at once
_ALL = (1 << _DRAWN) - 1  # stands for the turns of a long word
_LONG = _DRAWN // 3  # characters; a word has fewer than three candidates for each
_GROUP = 1_000_000  # characters of text whose words are cut together
_SHORT = 16  # characters; few words have more
_TOGETHER = 4_000  # words; their agendas fit into a processor's cache
_NO_MERGE = np.iinfo(np.int32).max
_SPARSE = 16  # places in the table of pairs for each pair


def merge_ranks(vocab: Vocabulary) -> dict[str, int]:
    """Place of every piece in the order of merging, best score first."""
    return {p: rank for rank, p in enumerate(sorted(vocab.ids, key=lambda p: -vocab.scores[vocab.ids[p]]))}


def segment(word: str, vocab: Vocabulary, ranks: dict[str, int], skipped: int = 0) -> tuple[array, int]:
    """Piece ids of one word with the spaces before it, and how many candidates had their turn.

    Bit ``i`` of ``skipped`` says that the candidate whose turn comes as number ``i`` is skipped.

    A candidate on the agenda is one number: the rank of the piece it makes, then where its
    left part, its right part and the character behind them start.
    """
    text = word.replace(SPACE, "\0").replace(" ", SPACE)
    n, width = len(text), len(text).bit_length()
    here = (1 << width) - 1
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = [((ranks[text[i : i + 2]] << width | i) << width | i + 1) << width | i + 2
              for i in range(n - 1) if text[i : i + 2] in ranks]
    heapq.heapify(agenda)
    turns = 0
    while agenda:
        candidate = heapq.heappop(agenda)
        end, right, left = candidate & here, candidate >> width & here, candidate >> 2 * width & here
        if ends[left] != right or ends[right] != end:
            continue  # one of the two parts has been merged since
        turns += 1
        if skipped >> turns - 1 & 1:
            continue
        ends[left], ends[right] = end, 0
        if end < n:
            before[end] = left
            rank = ranks.get(text[left : ends[end]])
            if rank is not None:
                heapq.heappush(agenda, ((rank << width | left) << width | end) << width | ends[end])
        if left:
            rank = ranks.get(text[before[left] : end])
            if rank is not None:
                heapq.heappush(agenda, ((rank << width | before[left]) << width | left) << width | end)
    found, at, ids = array("i"), 0, vocab.ids
    while at < n:
        piece = text[at : ends[at]]
        if piece in ids:
            found.append(ids[piece])
        else:  # a character outside the vocabulary, by its bytes
            found.extend(vocab.first_byte + b for b in word[at].encode("utf-8", "surrogatepass"))
        at = ends[at]
    return found, turns


class Agendas:
    """Cuts many words at once, as ``segment`` cuts each of them."""

    def __init__(self, vocab: Vocabulary, ranks: dict[str, int]):
        ids = vocab.ids
        self._by_rank = np.array([ids[p] for p in sorted(ranks, key=ranks.get)], np.int32)
        self._letters = np.full(0x110000, -1, np.int32)
        self._letters[:128] = vocab.first_byte + np.arange(128)  # such as a new line, which no piece holds
        letters = [p for p in ids if len(p) == 1]
        self._letters[[ord(p) for p in letters]] = [ids[p] for p in letters]
        self._letters[ord(" ")], self._letters[ord(SPACE)] = ids[SPACE], -1
        merges = {ids[p[:i]] << 32 | ids[p[i:]]: rank for p, rank in ranks.items() for i in range(1, len(p))
                  if p[:i] in ids and p[i:] in ids}
        self._pairs = np.array(sorted(merges), np.int64)
        self._ranks = np.array([merges[pair] for pair in self._pairs.tolist()], np.int32)
        self._place_pairs(len(vocab.pieces))

    def _place_pairs(self, n_pieces: int) -> None:
        """Fill a table that holds the pair of two pieces at the start of the left one plus the right one."""
        self._starts = np.zeros(n_pieces, np.int64)
        self._table = np.zeros(n_pieces + _SPARSE * len(self._pairs), np.int32)
        taken, draw = np.zeros(len(self._table), bool), random.Random(0)
        lefts, rights = self._pairs >> 32, self._pairs & 0xFFFFFFFF
        firsts = np.flatnonzero(np.diff(lefts, prepend=-1)).tolist()
        groups = sorted(pairwise([*firsts, len(lefts)]), key=lambda group: group[0] - group[1])
        for first, end in groups:  # the largest first, while there is most room
            start = 0
            while taken[rights[first:end] + start].any():
                start = draw.randrange(len(self._table) - n_pieces)
            self._starts[lefts[first]] = start
            taken[rights[first:end] + start] = True
            self._table[rights[first:end] + start] = np.arange(first, end)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours make."""
        pair = left.astype(np.int64) << 32 | right
        at = self._table[self._starts[left] + right]
        return np.where(self._pairs[at] == pair, self._ranks[at], _NO_MERGE)

    def cut(self, words: list[str], skips: np.ndarray) -> tuple[list[bytes | None], np.ndarray]:
        """Ids of every word and how many candidates had their turn; None for what ``segment`` has to cut.

        Those are words of 64 characters and more, or with characters outside the vocabulary and ASCII.
        """
        width = min(_DRAWN, max(map(len, words)) + 1)
        lengths = np.array([len(w) for w in words])
        text = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        inside = np.arange(width) < lengths[:, None]
        piece = np.where(inside, self._letters[text], -1)
        whole = (lengths < width) & ((piece >= 0) == inside).all(axis=1)
        following = np.tile(np.arange(1, width + 1, dtype=np.int16), (len(words), 1))
        before = following - 2
        ranks = np.full((len(words), width), _NO_MERGE, np.int32)
        both = inside[:, 1:] & whole[:, None]
        ranks[:, :-1][both] = self._rank(piece[:, :-1][both], piece[:, 1:][both])
        turns, row, turn = np.zeros(len(words), np.int64), np.arange(len(words)), 0
        while True:
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(row)), at]
            live = rank != _NO_MERGE
            if not live.any():
                break
            if live.mean() < 0.7:  # leave out the words that are done
                row, ranks, at, rank = row[live], ranks[live], at[live], rank[live]
                live = np.ones(len(row), bool)
            turns[row[live]] += 1
            ranks[np.flatnonzero(live), at[live]] = _NO_MERGE
            if turn < _DRAWN:
                live &= skips[row] >> np.uint64(turn) & np.uint64(1) == 0
            turn += 1
            here = np.flatnonzero(live)
            word, left = row[here], at[here]
            right = following[word, left]
            end = following[word, right]
            made = self._by_rank[rank[here]]
            piece[word, left], piece[word, right] = made, -1
            ranks[here, right] = _NO_MERGE
            following[word, left] = end
            more = end < lengths[word]
            before[word[more], end[more]] = left[more]
            ranks[here[more], left[more]] = self._rank(made[more], piece[word[more], end[more]])
            more = left > 0
            first = before[word[more], left[more]]
            ranks[here[more], first] = self._rank(piece[word[more], first], made[more])
        kept = piece >= 0
        ends, ids = np.append(0, np.cumsum(kept.sum(axis=1)) * 4).tolist(), piece[kept].astype("<i4").tobytes()
        return [ids[start:end] if ok else None for start, end, ok in zip(ends, ends[1:], whole.tolist())], turns


def _skips(n: int, dropout: float, key: int) -> np.ndarray:
    """``n`` numbers of 64 bits, each bit set with the probability ``dropout``."""
    digits = round(dropout * (1 << _DIGITS))
    if digits >> _DIGITS:
        return np.full(n, (1 << _DRAWN) - 1, np.uint64)
    drawn = np.random.PCG64(key).random_raw(_DIGITS * n).reshape(_DIGITS, n)
    bits = np.zeros(n, np.uint64)
    for i, row in enumerate(drawn):  # from the last digit to the first, each halves what came before
        bits = bits | row if digits >> i & 1 else bits & row
    return bits


class PieceEncoder:
    """Encodes and decodes whole texts; see ``segment`` for one word."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0):
        self.vocab = vocabulary(model)
        self._merges = merge_ranks(self.vocab)
        self._agendas = Agendas(self.vocab, self._merges)
        self._plain: tuple[dict[str, bytes], dict[str, int]] = {}, {}  # ids, and turns as bits
        self._dropout, self._seed = dropout, seed
        first, pieces = self.vocab.first_byte, self.vocab.pieces
        self._bytes = [piece.replace(SPACE, " ").encode() for piece in pieces]
        self._bytes[first : first + 256] = [bytes([b]) for b in range(256)]

    def _cut(self, words: list[str], skips: np.ndarray) -> tuple[list[bytes], list[int]]:
        if not words:
            return [], []
        found, turns = [None] * len(words), [0] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Words of like length together, so that few long ones do not widen the agendas of all.
        for alike in (np.flatnonzero(lengths < _SHORT), np.flatnonzero(lengths >= _SHORT)):
            for at in range(0, len(alike), _TOGETHER):
                places = alike[at : at + _TOGETHER]
                cuts = self._agendas.cut([words[i] for i in places.tolist()], skips[places])
                for i, ids, n in zip(places.tolist(), cuts[0], cuts[1].tolist()):
                    found[i], turns[i] = ids, n
        for i, ids in enumerate(found):
            if ids is None:
                ids, turns[i] = segment(words[i], self.vocab, self._merges, int(skips[i]))
                found[i] = ids.tobytes()
        return found, turns

    def _learn(self, words: set[str]) -> None:
        ids, masks = self._plain
        new = words.difference(ids)
        if len(ids) + len(new) > CACHED_WORDS:
            for word in list(islice(ids, KEPT_WORDS, None)):
                del ids[word], masks[word]
            new = words.difference(ids)
        new = list(new)
        found, turns = self._cut(new, np.zeros(len(new), np.uint64))
        ids.update(zip(new, found))
        masks.update(zip(new, [_ALL if len(word) > _LONG else (1 << n) - 1 for word, n in zip(new, turns)]))

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        text = " " + text
        if "  " in text or text[-1] == " " or "\0" in text:
            return _WORDS.findall(text)
        return text.replace(" ", "\0 ").split("\0")[1:]

    def _cut_long(self, word: str, key: int) -> bytes:
        """Ids of a word that is too long for one number's bits, under its own draws."""
        more = _skips(3 * len(word) // _DRAWN + 1, self._dropout, key)
        skipped = int.from_bytes(more.astype("<u8").tobytes(), "little")
        return segment(word, self.vocab, self._merges, skipped)[0].tobytes()

    def encode_all(self, texts: list[str], key: int = 0) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers.  Another ``key`` cuts the same texts anew."""
        cut = [self._words(text) for text in texts]
        words = list(chain.from_iterable(cut))
        starts = list(accumulate(map(len, cut), initial=0))
        self._learn(set(words))
        ids, masks = self._plain
        found = list(map(ids.__getitem__, words))
        if self._dropout:
            turns = np.fromiter(map(masks.__getitem__, words), np.uint64, len(words))
            skips, keys = np.zeros(len(words), np.uint64), []
            for text, start, end in zip(texts, starts, starts[1:]):
                keys.append(xxhash.xxh3_64_intdigest(f"{self._seed} {key} {text}".encode("utf-8", "surrogatepass")))
                if text:
                    skips[start:end] = _skips(end - start, self._dropout, keys[-1])
            for place in np.flatnonzero(turns == _ALL).tolist():
                i = bisect_right(starts, place) - 1
                if len(texts[i]) > _LONG:
                    found[place] = self._cut_long(words[place], keys[i] + place - starts[i] + 1)
                    skips[place] = 0
            hit = np.flatnonzero(skips & turns)
            places = hit.tolist()
            for place, pieces in zip(places, self._cut([words[i] for i in places], skips[hit])[0]):
                found[place] = pieces
        return [b"".join(found[start:end]) for start, end in pairwise(starts)]

    def encode(self, text: str, key: int = 0) -> bytes:
        return self.encode_all([text], key)[0]

    def plain_bytes(self, ids: bytes) -> bytes:
        """The text in UTF-8 that ids as ``encode`` gives them were made from."""
        return b"".join(map(self._bytes.__getitem__, array("i", ids)))[1:]

    def decode(self, ids) -> str:
        """The exact text that was encoded."""
        return self.plain_bytes(array("i", ids).tobytes()).decode("utf-8", "surrogatepass")


@kept_between_tasks
def _encoder(model: bytes, dropout: float, seed: int) -> PieceEncoder:
    return PieceEncoder(model, dropout, seed)


def _encoded(texts: pa.Array, encoder: PieceEncoder) -> Iterator[tuple[list[str | None], list[bytes]]]:
    """Groups of texts with their ids."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size > _GROUP:
            yield group, encoder.encode_all([t or "" for t in group])
            group, size = [], 0
    yield group, encoder.encode_all([t or "" for t in group])


def _lists(found: list[bytes], valid: list[bool]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(found), "<i4"))
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([not v for v in valid], pa.bool_()))


def piece_ids(text, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """Piece ids of a text as ``array<int>``; NULL for NULL, empty for an empty text.

    With ``dropout`` 0 these are the ids that the SentencePiece library gives.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        found = [ids for _, group in _encoded(texts, _encoder(model, dropout, seed)) for ids in group]
        return _lists(found, texts.is_valid().to_pylist())

    return encoded(F.col(text) if isinstance(text, str) else text)


def checked_piece_ids(text, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """Struct of the ``ids`` of ``piece_ids`` and whether they give the text back, ``lossless``."""

    @F.arrow_udf("struct<ids:array<int>,lossless:boolean>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder, found, lossless = _encoder(model, dropout, seed), [], []
        for group, ids in _encoded(texts, encoder):
            found += ids
            lossless += [encoder.plain_bytes(x) == (t or "").encode() for t, x in zip(group, ids)]
        return pa.StructArray.from_arrays(
            [_lists(found, texts.is_valid().to_pylist()), pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    return encoded(F.col(text) if isinstance(text, str) else text)


def piece_text(ids, model: bytes) -> Column:
    """The text that a list of piece ids was made from; NULL for NULL."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        encoder = _encoder(model, 0.0, 0)
        return pa.array([encoder.decode(x.values.to_numpy()) if x.is_valid else None for x in lists],
                        pa.string())

    return decoded(F.col(ids) if isinstance(ids, str) else ids)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document under merge-dropout, and whether they decode to its text."""
    ship_package(spark)
    model = read_model(tokenizer_dir)
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    rows = documents.select("doc_id", checked_piece_ids("text", model).alias("pieces"))
    return rows.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.ids", "pieces.lossless")
