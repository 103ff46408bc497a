"""Address lists against every rule tried in turn, odd addresses, and the filter itself."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from captionprep.llm.url_filter import JUDGE_PAGES_SQL, bloom_filter, judge_pages, judge_urls, may_hold
from tests.conftest import tables_root
from tests.oracle import assert_same

RULES = "host string, path string, verdict string"


def brute_force(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    best = None
    for rule_host, rule_path, verdict in rules:
        if rule_host is None or verdict is None:
            continue
        rule_host, rule_path = rule_host.lower(), rule_path or ""
        covers = path.startswith(rule_path) if rule_path[-1:] in ("", "/") else path == rule_path
        if covers and (host == rule_host or host.endswith("." + rule_host)):
            rule = rule_host + rule_path
            best = max(best or (-1,), (len(rule), len(rule_host), rule, verdict))
    return (host, path, *(best[2:] if best else (None, "allow")))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_pages_match_sql(spark, folder):
    tables = os.path.join(tables_root(), folder)
    assert_same(judge_pages(spark, tables), tables, JUDGE_PAGES_SQL)


def test_random_lists_match_brute_force(spark):
    draw = random.Random(5)

    def host():
        return ".".join(draw.choice(["a", "b", "com", "B", ""]) for _ in range(draw.randrange(1, 5)))

    def path():
        return "".join(draw.choice(["/", "/x", "/y/", "z"]) for _ in range(draw.randrange(4)))

    rules = [(host(), ("/" + path()) * draw.randrange(2), draw.choice(["allow", "block"])) for _ in range(150)]
    rules += [(None, "/", "block"), ("a", None, "block"), ("com", "/", None)]
    urls = [f"http://{host()}/{path()}{draw.choice(['', '?q=/x/', '#/y'])}" for _ in range(400)]
    urls += [None, "", "a.com/x", "http://", "x://a.com", "http://u://a/", "http://a?b://c/", "http://a.com/\n/x/"] * 2
    # Columns named like those that the filter adds or uses on its way.
    pages = spark.createDataFrame([(u, i, "v", "p") for i, u in enumerate(urls)], "url string, at int, verdict string, place string")
    found = judge_urls(pages, spark.createDataFrame(rules, RULES)).orderBy("at").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [brute_force(u, rules) for u in urls]
    assert {r.place for r in found} == {"p"}


def test_empty_tables(spark):
    no_rules, no_pages = spark.createDataFrame([], RULES), spark.createDataFrame([], "url string")
    page = spark.createDataFrame([("http://a.com/" + "x/" * 3000,)], "url string")
    assert [r.verdict for r in judge_urls(page, no_rules).collect()] == ["allow"]
    rules = spark.createDataFrame([("a.com", "/x/", "block")], RULES)
    assert [r.verdict for r in judge_urls(page, rules).collect()] == ["block"]
    assert judge_urls(no_pages, rules).count() == 0


def test_filter_holds_all_and_lets_few_others_pass(spark):
    addresses = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("address"))
    blocks = bloom_filter(addresses.where("id < 10000"), 2500).scalar()
    passed = addresses.select("address", may_hold(blocks, F.col("address"), 2500).alias("may"))
    listed = F.substring("address", 5, 9).cast("int") < 10_000
    assert passed.where(listed & ~F.col("may")).count() == 0
    assert passed.where(~listed & F.col("may")).count() < 300
