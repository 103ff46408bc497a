"""Repeated strings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from captionprep.llm import repeated_spans
from captionprep.llm.repeated_spans import LENGTH, repeated_starts, without_repeats


def test_repeated_starts_equal_brute_force():
    draw = random.Random(2)
    for length in (1, 3, 8, 13):
        text = [draw.randrange(2) for _ in range(300)] + [5] * 40 + [draw.randrange(3) for _ in range(200)]
        strings = [tuple(text[i : i + length]) for i in range(len(text) - length + 1)]
        times = Counter(strings)
        expected = [times[s] > 1 for s in strings]
        assert repeated_starts(np.array(text, np.uint8), length).tolist() == expected


@pytest.mark.parametrize("hot_runs, block", [(1000, 1_000_000), (2, 1_000_000), (2, 400)])
def test_cut_texts_equal_brute_force(spark, monkeypatch, hot_runs, block):
    monkeypatch.setattr(repeated_spans, "HOT_RUNS", hot_runs)
    monkeypatch.setattr(repeated_spans, "BLOCK_STRINGS", block)
    draw = random.Random(9)

    def prose(n):
        return "".join(draw.choice("abcdé ") for _ in range(n))

    passage, page = prose(450), prose(900)
    texts = [None, "", "short", "a" * 500, page, page, page[:400] + "!" + page[400:], page[100:], prose(3000)]
    texts += [prose(50) + passage[draw.randrange(200) :] + prose(60) for _ in range(12)]
    texts += [passage[:190], prose(150) + passage[:198] + prose(3)]
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    expected = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if times[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        rest = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((len(d), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), rest))
    table = spark.createDataFrame(list(enumerate(texts)), "mark int, text string")
    found = without_repeats(table).orderBy("mark").collect()
    assert [(r.repeats.n_bytes, r.repeats.n_removed, r.repeats.n_spans, bytes(r.repeats.rest)) for r in found] == expected
    assert without_repeats(table.limit(0)).count() == 0
