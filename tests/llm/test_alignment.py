"""Token alignment against whole-text tokenization and a comparison of all ends."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from captionprep.llm.alignment import BothTokenizers, align_texts, common_ends, with_link_counts
from captionprep.llm.graph import stored
from captionprep.llm.pieces import SPACE, read_model

JSON = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
ODD = ["", " ", "  ", "a", " a", "a  b ", "\n a  b\t\tq", "it's  'll ve", "x\0 y", "é漢 <|endoftext|> <s> z 🎉", "tail   ",
       f"a {SPACE}b", "a b　c", "an extraordinary tokenization of words " * 40, "ﬁ ½ Å é", "a\r\nb", "9" * 50]


def brute_force(texts):
    """Expected rows, from whole texts and sets of ends."""
    ours, theirs = Tokenizer.from_str(JSON), SentencePieceProcessor(model_proto=read_model())
    ours.encode_special_tokens = True
    a_bytes, b_bytes = BothTokenizers(JSON, read_model()).tokens
    documents, counts = [], Counter()
    for text in texts:
        a = ours.encode(" " + text, add_special_tokens=False).ids if text else []
        b = theirs.encode(text) if text else []
        if any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in ((a_bytes, a), (b_bytes, b))):
            a, b = [], []
        ends_a, ends_b = ({int(e): i for i, e in enumerate(np.cumsum([len(t[i]) for i in ids]))}
                          for t, ids in ((a_bytes, a), (b_bytes, b)))
        common = sorted(ends_a.keys() & ends_b.keys())
        groups, i, j = [], 0, 0
        for end in common:
            next_i, next_j = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[i:next_i])) + "|" + ",".join(map(str, b[j:next_j])))
            i, j = next_i, next_j
        links = [(a[ends_a[e]], b[ends_b[e]]) for e in common]
        counts.update(links)
        documents.append((len(a), len(b), len(common), ";".join(groups), links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*d[:4], sum(counts[x] == best[x[1]] for x in d[4]), sum(counts[x] for x in d[4])) for d in documents]


def test_rows_equal_brute_force(spark):
    draw = random.Random(4)
    words = ["token", "izer", "Straße", "the", "of", "über", "naïve", "x1", ",", "..", "日本", "\n", "", "internationalisation"]
    texts = ODD + ["".join(draw.choice(words) + draw.choice(["", " "]) for _ in range(draw.randrange(60))) for _ in range(200)]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, "n", 1)], "doc_id long, text string, links string, block int")
    aligned = stored(align_texts(docs.repartition(3), JSON, read_model()), "aligned")
    found = with_link_counts(aligned).collect()
    expected = dict(enumerate(brute_force(texts)))
    expected[None] = (0, 0, 0, "", 0, 0)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(rows) + 1
    assert expected[11][0] == 0 < expected[10][0]


@pytest.mark.parametrize("share", [0.02, 0.5, 0.98])
def test_common_ends_equal_an_intersection(share):
    draw = np.random.default_rng(6)
    for n in (0, 1, 2, 50, 3000):
        both = np.arange(1, n + 1)
        a, b = both[draw.random(n) < share], both[draw.random(n) < share]
        for x, y in ((a, b), (a, a), (a, b[:0])):
            at_x, at_y = common_ends(x, y)
            assert x[at_x].tolist() == y[at_y].tolist() == np.intersect1d(x, y).tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(stored(align_texts(docs, JSON, read_model()), "aligned")).collect() == []
