"""Benchmark search against brute force, line templates, and the whole pipeline."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from captionprep.llm.decontamination import contained_items, without_benchmark
from captionprep.llm.language_id import with_known_language
from captionprep.llm.line_templates import drop_recurring_lines
from captionprep.llm.near_duplicates import without_near_duplicates
from captionprep.llm.repeated_spans import without_repeats

DRAW = random.Random(11)
LETTERS = str.maketrans("0123456789", "abcdefghij")


def words(n, kinds=5000):
    return [f"w{DRAW.randrange(kinds)}".translate(LETTERS) for _ in range(n)]


def shingles(text):
    found = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def test_contained_items_equal_brute_force(spark):
    items = [(i, " ".join(words(n))) for i, n in enumerate([4, 5, 6, 9, 20, 60, 60])]
    items += [(7, None), (8, ""), (9, items[4][1]), (None, "One, two three! four five")]
    docs = [None, "", "one two THREE four\nfive", "one two three four"]
    for _, text in items[:7]:
        for changes in (0, 1, 2, 4):
            part = text.split()
            for _ in range(changes):
                part[DRAW.randrange(len(part))] = "other"
            docs.append(" ".join(words(DRAW.choice([0, 30, 3000])) + part + words(20)))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs + docs[:6])], "doc_id int, text string, item int")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    expected = {(d, i) for d in docs for i, t in items if shingles(t)
                and 100 * len(shingles(t) & shingles(d)) >= 80 * len(shingles(t))}
    text = table.selectExpr("xxhash64(text) text_hash", "text").distinct()
    found = contained_items(table, benchmark).join(text, "text_hash").collect()
    assert {(r.text, r.item_id) for r in found} == expected and len(found) == len(expected) > 10
    clean = [r.text for r in without_benchmark(table, benchmark).collect()]
    assert sorted(clean, key=str) == sorted((t for t in docs + docs[:6] if t not in {d for d, _ in expected}), key=str)
    assert contained_items(table, benchmark.limit(0)).count() == 0


def test_boilerplate_goes_and_copied_documents_stay(spark):
    copied = "\n".join(" ".join(words(12)) for _ in range(4))
    notice = "Posted by {} on day {} of the month in our forum"
    docs = [copied] * 40 + [None, "", "\n\n"]
    own = [" ".join(words(15)) for _ in range(60)]
    last = [" ".join(words(15)) for _ in range(60)]
    docs += [f"{a}\n\n{notice.format(DRAW.choice(['ann', 'bob', 'eve']), i)}\n{b}" for i, (a, b) in enumerate(zip(own, last))]
    table = spark.createDataFrame([(t, "x") for t in docs], "text string, line string")
    cleaned = [r.text for r in drop_recurring_lines(table).collect()]
    expected = docs[:43] + [f"{a}\n\n{b}" for a, b in zip(own, last)]
    assert sorted(cleaned, key=str) == sorted(expected, key=str)
    assert drop_recurring_lines(table.limit(0)).count() == 0


NOTICE = "\n".join(["All rights reserved by the owners", "Les.", "Printed on paper", "Ask before you copy this"])


def test_all_lines_of_a_notice_go(spark):
    own = ["\n".join(" ".join(words(12)) for _ in range(3)) for _ in range(40)]
    table = spark.createDataFrame([(f"{t}\n{NOTICE}",) for t in own], "text string")
    assert {r.text for r in drop_recurring_lines(table).collect()} == set(own)


def test_two_notices_of_one_leaf_go(spark):
    notices = ["Printed by the owners of this old forum", "Printed by the makers with all due care"]
    own = [f"{' '.join(words(12))}\n{' '.join(words(12))}" for _ in range(80)]
    table = spark.createDataFrame([(f"{t}\n{notices[i % 2]}",) for i, t in enumerate(own)], "text string")
    assert {r.text for r in drop_recurring_lines(table).collect()} == set(own)


def test_notices_on_short_pages_go(spark):
    footer = "\n".join(NOTICE.split("\n")[:3])
    own = [" ".join(words(12)) for _ in range(60)]
    table = spark.createDataFrame([(f"{t}\n{footer}",) for t in own], "text string")
    assert {r.text for r in drop_recurring_lines(table).collect()} == set(own)


def test_clashing_columns_half_the_rows_alike_and_empty_tables(spark):
    names = ["_text", "_lines", "_hit", "_spans", "own_text", "Own_id", "lines", "hit", "spans", "found"]
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in names)
    same, item = " ".join(words(60)), " ".join(words(20))
    texts = [same] * 60 + [" ".join(words(40)) for _ in range(50)] + [None, "", item]
    docs = spark.createDataFrame([(i, t, *range(len(names))) for i, t in enumerate(texts)], schema)
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    for step, left in ((drop_recurring_lines, 113), (without_near_duplicates, 54), (with_known_language, 113),
                       (lambda d: without_benchmark(d, benchmark), 112), (lambda d: without_repeats(d).drop("repeats"), 113)):
        out = step(docs)
        assert out.columns == docs.columns and out.count() == left
        assert all(tuple(r)[2:] == tuple(range(len(names))) for r in out.collect())
        assert step(docs.limit(0)).count() == 0


def test_texts_in_no_learned_language_go(spark):
    texts = ["the cat sat on the mat and the dog ran"] * 20 + ["der Hund und die Katze sind in dem Haus"] * 20
    docs = spark.createDataFrame(
        [(i, t, "en" if t[0] == "t" else "de", 0) for i, t in enumerate(texts)]
        + [(90, "кошка сидела на коврике", None, 0), (91, "1234", None, 0), (92, "the dog and the cat", None, 0)],
        "doc_id long, text string, lang string, found int")
    assert {r.doc_id for r in with_known_language(docs).where("doc_id > 50").collect()} == {92}
    assert {r.text[:3] for r in with_known_language(docs, languages=["de"]).collect()} == {"der"}
    assert with_known_language(docs.drop("lang")).count() == docs.count()


def test_copies_neither_protect_a_notice_nor_count_as_documents(spark):
    copied = [" ".join(words(12)) for _ in range(12)]
    changed = []
    for i in range(120):
        changed.append(list(copied))
        changed[-1][i % 12] = " ".join(words(12))
    line = "Posted by the owners of this forum"
    own = [(" ".join(words(12)), " ".join(words(12))) for _ in range(40)]
    docs = [f"{a}\n{line}\n{b}" for a, b in own] + ["\n".join([*x, line]) for x in changed]
    table = spark.createDataFrame([(t,) for t in docs + docs[40:41] * 200], "text string")
    cleaned = {r.text for r in drop_recurring_lines(table).collect()}
    assert cleaned == {*(f"{a}\n{b}" for a, b in own), *("\n".join(x) for x in changed)}


def test_pipeline_over_ordinary_and_odd_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        before = spark.read.parquet(f"{folder}/documents.parquet")
        after = corpus_pipeline.run(spark, folder)
        assert after.columns == [*before.columns, "piece_ids"]
        assert 0.5 * before.count() < after.count() < before.count()
        assert after.where("piece_ids is null").count() == 0
