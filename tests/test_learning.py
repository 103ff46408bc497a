"""Learned word tables against a plain computation, and what they keep on disk."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from captionprep.config import work_root
from captionprep.translation.learning import learn_lexicon

SCHEMA = "LANGUAGE string, TEXT string, ENG_TEXT string"


def plainly_learned(rows, rounds=5, least=0.55):
    texts = [(language, Counter(text.split(" ")), Counter(english.split(" ")))
             for language, text, english in {row for row in rows if None not in row}]
    likely = defaultdict(lambda: 1.0)
    for _ in range(rounds):
        received, totals = Counter(), Counter()
        for language, words, english in texts:
            words.pop("", None), english.pop("", None)
            for e, n in english.items():
                whole = sum(m * likely[language, w, e] for w, m in words.items())
                for w, m in words.items():
                    share = n * m * likely[language, w, e] / whole
                    received[language, w, e] += share
                    totals[language, w] += share
        likely = {(language, w, e): x / totals[language, w] for (language, w, e), x in received.items()}
    n_rows = Counter((language, w) for language, words, _ in texts for w in words)
    return [(*key, pytest.approx(p), n_rows[key[:2]]) for key, p in sorted(likely.items()) if p > least]


@pytest.mark.parametrize("block_pairs", [6, 40, 1_000_000])
def test_every_size_of_blocks_learns_the_same(spark, block_pairs):
    rows = [  # captions made up for the test
        ("de", "das rote Haus", "the red house"), ("de", "das rote Haus", "the red house"), ("de", "das Haus", "the house"),
        ("de", "das  das Auto ", "the the car"), ("de", "rote Schuhe", "red shoes"), ("de", "das Auto fährt", ""),
        ("de", "", "the end"), ("fr", "la maison", "the house"), ("fr", "la voiture", "the car"), ("ja", "家", ""),
        ("de", None, "the"), (None, "das", "the"), ("fr", "la", None)]
    found = {(r.LANGUAGE, r.word, r.english): (r.probability, r.n_rows)
             for r in learn_lexicon(spark.createDataFrame(rows, SCHEMA), block_pairs=block_pairs).collect()}
    expected = plainly_learned(rows)
    assert [(*key, *found[key]) for key in sorted(found)] == expected and len(expected) > 5


def test_pairs_of_words_are_not_stored(spark):
    def stored() -> int:
        top = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(top) for name in names)

    work_root(spark)
    rows = [("de", " ".join(f"w{i}" for i in range(k, k + 200)), " ".join(f"e{i}" for i in range(k, k + 200))) for k in range(4)]
    before = stored()
    learn_lexicon(spark.createDataFrame(rows, SCHEMA)).collect()
    assert stored() - before < 1_000_000  # the 160,000 pairs would take more
