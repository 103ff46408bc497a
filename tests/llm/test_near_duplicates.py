"""Near-duplicate groups and components against brute force."""

from __future__ import annotations

import random
import re

import pytest

from captionprep.llm import near_duplicates
from captionprep.llm.graph import connected_components
from captionprep.llm.near_duplicates import near_duplicate_groups


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_components(spark, shape):
    draw = random.Random(5)
    links = {"chain": [(i, i + 1) for i in range(60)], "star": [(7, i) for i in range(50)], "none": [],
             "random": [(draw.randrange(90), draw.randrange(90)) for _ in range(70)]}[shape]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = components({n for link in links for n in link if link[0] != link[1]}, links)
    roots = {r.node: r.root for r in found}
    assert roots.keys() == expected.keys()
    assert len(set(roots.values())) == len(set(expected.values())) == len({*zip(roots.values(), map(expected.get, roots))})


def shingles(text, n):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_brute_force(spark, n):
    draw = random.Random(n)
    texts = [None, "", " \n", "One", "one", "ÉTÉ x", "été x", "a b", "a\tB"]
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([30, 60, 200]))]
        for _ in range(draw.choice([1, 4, 9])):
            changed = [w if draw.random() > 0.03 else "new" for w in words]
            texts.append(" ".join(changed))
    rows = list(enumerate(texts, 10))
    sets = {i: shingles(t, n) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    found = {r.doc_id: r for r in near_duplicate_groups(docs, words=n).collect()}
    assert {i: r.component_id for i, r in found.items()} == components(sets, links)
    assert all(found[i].n_shingles == len(s) for i, s in sets.items())


@pytest.mark.parametrize("block", [300, 500_000])
def test_loose_group_in_blocks(spark, monkeypatch, block):
    """Copies of one text that differ from each other by about the threshold."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(w if draw.random() > 0.06 else f"new{draw.random()}" for w in words) for _ in range(60)]
    sets = {i: shingles(t, 2) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, words=2).collect()}
    assert found == components(sets, links)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "d"), (2, None)],
                                 "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (1, 1), (None, 1), (None, None), (2, 2)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
