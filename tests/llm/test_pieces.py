"""Token counts against brute force; piece ids against SentencePiece and their own decoding."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from captionprep.llm import piece_encoding
from captionprep.llm.piece_encoding import (
    Agendas,
    PieceEncoder,
    _skips,
    checked_piece_ids,
    merge_ranks,
    piece_ids,
    piece_text,
    segment,
)
from captionprep.llm.pieces import SPACE, read_model, vocabulary
from captionprep.llm.token_counts import WordCounts, token_count

ODD = ["", " ", "  ", "a", " a", "a  b ", "\n a  b\t\tq", "x\0 y", "é漢 🎉 z", f"{SPACE}a {SPACE}", "   lead", "tail   ",
       "an extraordinary  tokenization of words" * 3, "a" * 3000]


def brute_force(word, scores, byte):
    """(score, -tokens) of the best of all segmentations."""
    if not word:
        return 0.0, 0
    width = len(word[-1].encode())
    rest = brute_force(word[:-1], scores, byte)
    ways = [(rest[0] + width * byte, rest[1] - width)]
    for start in range(len(word)):
        if word[start:] in scores:
            rest = brute_force(word[:start], scores, byte)
            ways.append((rest[0] + scores[word[start:]], rest[1] - 1))
    return max(ways)


@pytest.mark.parametrize("max_nodes", [100_000, 20])
def test_trie_counts_equal_brute_force(max_nodes):
    draw = random.Random(3)
    pieces = [SPACE, "a", "b", "ab", "ba", "aba", SPACE + "a", "bab", "bb"]
    scores = {p: -draw.uniform(1, 9) for p in pieces}
    counts = WordCounts(scores, max_nodes)
    for _ in range(300):
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(9)))
        assert counts[word] == -brute_force(SPACE + word, scores, min(scores.values()) - 10)[1]


def test_token_count_over_odd_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("the  house",), ("the  house",)], "text string")
    found = [tuple(r.c) for r in docs.select(token_count("text", read_model()).alias("c")).collect()]
    assert found[:2] == [(0, 0), (0, 0)] and found[2] == found[3] and found[2][0] == 3


def test_no_dropout_equals_the_library():
    library, own = SentencePieceProcessor(model_proto=read_model()), PieceEncoder(read_model(), 0.0)
    for text in ODD:
        if text and SPACE not in text and "\0" not in text:
            assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text), text


def test_dropout_varies_and_decodes():
    encoders = [PieceEncoder(read_model(), 0.3, seed) for seed in (1, 1, 2)]
    for text in ODD:
        a, b, c = (e.encode(text, 5) for e in encoders)
        assert a == b
        assert all(encoders[0].decode(np.frombuffer(x, "<i4")) == text for x in (a, c))
    assert encoders[0].encode(ODD[-2]) != encoders[2].encode(ODD[-2])


def naive_cut(word, scores, skipped):
    """Merges the best pair of neighbours, turn by turn; a skipped pair stays until a neighbour changes."""
    parts, passed, turn = [(c, i) for i, c in enumerate(word)], set(), 0
    while True:
        pairs = [(-scores[a + b], at, i) for i, ((a, at), (b, _)) in enumerate(zip(parts, parts[1:]))
                 if a + b in scores and (at, len(a), len(b)) not in passed]
        if not pairs:
            return [part for part, _ in parts], turn
        _, at, i = min(pairs)
        turn += 1
        if skipped >> turn - 1 & 1:
            passed.add((at, len(parts[i][0]), len(parts[i + 1][0])))
        else:
            parts[i : i + 2] = [(parts[i][0] + parts[i + 1][0], at)]


def test_cuts_with_skips_equal_a_naive_encoder():
    vocab, draw = vocabulary(read_model()), random.Random(8)
    scores = {p: vocab.scores[i] for p, i in vocab.ids.items()}
    ranks = merge_ranks(vocab)
    words = [" " + "".join(draw.choices("etaoinshrdlué", k=draw.randrange(1, 20))) for _ in range(600)] + ["  a", " ", "x"]
    skips = np.array([draw.getrandbits(64) & draw.getrandbits(64) for _ in words], np.uint64)
    found, turns = Agendas(vocab, ranks).cut(words, skips)
    for word, ids, n, skipped in zip(words, found, turns.tolist(), skips.tolist()):
        expected, n_turns = naive_cut(word.replace(" ", SPACE), scores, skipped)
        assert [vocab.pieces[i] for i in np.frombuffer(ids, "<i4")] == expected and n == n_turns
        assert segment(word, vocab, ranks, skipped)[0].tobytes() == ids


def test_words_with_new_lines_are_cut_together_with_the_others():
    vocab, draw = vocabulary(read_model()), random.Random(4)
    ranks = merge_ranks(vocab)
    words = [" end.\nStart", "\n", " a\tb\n\n", " x\0y\0", " the"] * 20
    skips = np.array([draw.getrandbits(64) & draw.getrandbits(64) for _ in words], np.uint64)
    found, turns = Agendas(vocab, ranks).cut(words, skips)
    for word, ids, n, skipped in zip(words, found, turns.tolist(), skips.tolist()):
        expected, expected_turns = segment(word, vocab, ranks, skipped)
        assert (ids, n) == (expected.tobytes(), expected_turns)


def test_the_first_words_stay_when_there_is_no_more_room(monkeypatch):
    monkeypatch.setattr(piece_encoding, "CACHED_WORDS", 6)
    monkeypatch.setattr(piece_encoding, "KEPT_WORDS", 2)
    texts = ["one two three", "four five six", "seven one eight", "nine ten two"]
    own, library = PieceEncoder(read_model(), 0.0), SentencePieceProcessor(model_proto=read_model())
    first = own.encode("one two") and set(own._plain[0])
    for text in texts * 2:
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text)
        assert first <= set(own._plain[0]) and len(own._plain[0]) <= 6


def test_a_word_is_cut_anew_wherever_it_occurs():
    encoder, word = PieceEncoder(read_model(), 0.1), "extraordinary"
    texts = [f"{i} {word} {word}" for i in range(2000)]
    pieces = [encoder.encode(t) for t in texts]
    ways = {p[-20:] for p in pieces}
    plain = PieceEncoder(read_model(), 0.0).encode(word)
    assert len(ways) > 20 and 0.2 < sum(p.endswith(plain) for p in pieces) / len(texts) < 0.9
    assert np.mean([bin(x).count("1") for x in _skips(10_000, 0.1, 3).tolist()]) == pytest.approx(6.4, rel=0.02)


def test_columns_over_odd_rows(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None, None])], "i int, text string")
    ids = docs.withColumn("ids", piece_ids("text", read_model(), 0.5, 7))
    rows = ids.withColumn("back", piece_text("ids", read_model())).collect()
    assert all(r.back == r.text for r in rows) and rows[0].ids == [] and rows[-1].ids is None
    checked = docs.select("i", checked_piece_ids("text", read_model(), 0.5, 7).alias("c"))
    assert [r.c.lossless for r in checked.collect()] == [True] * len(rows)
    assert {r.i: r.c.ids for r in checked.collect()} == {r.i: r.ids for r in rows}
