"""Spelling variants against a comparison of all pairs of words, and the counts behind them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from captionprep.llm.spelling import Acceptor, spelling_forms, word_counts


def edits(word, letters):
    """All words one inserted, deleted or replaced letter away."""
    found = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    found |= {word[:i] + word[i + 1 :] for i in range(len(word))}
    found |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return found - {word}


def brute_force(counts, letters, ratio=5):
    found = {}
    for word, n in counts.items():
        near = edits(word, letters) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        found[word] = n, len(near), form, counts[form] if form is not None else None
    result = set()
    for word, (n, n_near, form, form_n) in found.items():
        root = word
        while found[root][2] is not None:
            root = found[root][2]
        result.add((word, form, root, n, n_near, form_n))
    return result


def test_forms_equal_brute_force(spark):
    draw = random.Random(1)
    words = {"".join(draw.choice("aabé") for _ in range(draw.randrange(9))) for _ in range(600)}
    long = "abcdefghij" * 7
    words |= {long, long[:33] + long[34:], "x" + long, long + "x", long[:-1], "a" * 40, "a" * 41, "b" + "a" * 40}
    counts = {w: 5 ** draw.randrange(7) for w in words}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = [tuple(r) for r in spelling_forms(vocabulary).collect()]
    assert len(found) == len(counts) and set(found) == brute_force(counts, "abé" + "cdefghijx")
    assert any(form != root and form for _, form, root, *_ in found)


def test_very_long_words_and_an_empty_vocabulary(spark):
    long = "".join(random.Random(2).choices("abc", k=200_000))
    rows = [(long, 50), (long[:70_000] + long[70_001:], 2), (long + "é", 1)]
    found = {r.n: r for r in spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found[50].n_near == 2 and found[2].root == found[1].form == long
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_equal_states_are_kept_once():
    machine = Acceptor()
    state = machine.state(sorted(["bat", "cat", "rat", "bats", "cats", "rats"]))
    assert len(machine.ends) == 5 and len(set(machine.arcs[state].values())) == 1
    assert sorted(machine.common(state, state)) == ["bat", "bats", "cat", "cats", "rat", "rats"]


def test_word_counts_equal_a_plain_count(spark):
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("ABcdÀé÷ż-", k=9)) for _ in range(300)) for _ in range(40)]
    rows = [(i, t, "n") for i, t in enumerate([*texts, None, "", "Straße", "abcdefg " * 9])]
    expected = Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            expected[run] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    found = {r.word: r.n for r in word_counts(docs).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6}
