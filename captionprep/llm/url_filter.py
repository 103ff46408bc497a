"""Allow and block lists for web addresses, by a Bloom filter and an exact join.

A list names hosts, folders and pages: ``example.com`` with path ``/en/`` covers that folder
of the host and of its subdomains.  So an address is judged by looking up its own beginnings
(``www.example.com/en/``, ``example.com/en/``, ``com/``, ...).  Nearly all of them are on no
list.  A blocked Bloom filter of the list drops those without a shuffle; what passes goes to
an exact hash join, which removes the few that passed by chance.

Everything runs in Spark's own functions.  The filter has a fixed largest size: beyond it more
addresses reach the join, and the result stays the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join
from captionprep.llm.graph import spare_names, stored

BITS_PER_ADDRESS = 16
BITS_SET = 4  # of the 64 in an address's block
MAX_BLOCKS = 1 << 20  # 8 MB, for four million listed addresses; more only let more pass
BROADCAST_BYTES = 8 << 20  # of listed addresses; a longer list is joined by a shuffle

# Language editions of the example hosts that a crawl leaves out, and exceptions to them.
EDITIONS = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url) -> tuple[Column, Column]:
    """Host in lower case (ASCII letters only) and path of an address; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    host, path = (F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _slashes(path: Column) -> Column:
    return F.size(F.split(path, "/")) - 1


def _folder(path: Column, depth: Column) -> Column:
    """The beginning of a path up to its slash number ``depth``, of which it has as many at least."""
    ending = F.when(depth > 0, F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.array_join(F.slice(F.split(path, "/"), 1, depth), "/"), ending)


def _tail(host: Column, labels: Column) -> Column:
    parts = F.split(host, r"\.")
    n = F.least(F.size(parts), labels)
    return F.array_join(F.slice(parts, -n, n), ".")


def _block_and_mask(address: Column, n_blocks: int) -> tuple[Column, Column]:
    """The one 64-bit block of the filter that an address belongs to, and its bits in there."""
    digest = F.xxhash64(address)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")) for i in range(BITS_SET)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return F.pmod(F.shiftright(digest, 6 * BITS_SET), F.lit(n_blocks)).cast("int"), mask


def bloom_filter(addresses: DataFrame, n_blocks: int) -> DataFrame:
    """One row with the filter's blocks as an array, made from the first column of ``addresses``."""
    block, mask = _block_and_mask(F.col(addresses.columns[0]), n_blocks)
    filled = addresses.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(
        F.bit_or("mask").alias("mask"))
    every = addresses.sparkSession.range(n_blocks).select(F.col("id").cast("int").alias("block"))
    rows = every.join(filled, "block", "left").select("block", F.coalesce("mask", F.lit(0)).alias("mask"))
    return rows.agg(F.array_sort(F.collect_list(F.struct("block", "mask")))["mask"].alias("blocks"))


def may_hold(blocks: Column, address: Column, n_blocks: int) -> Column:
    """False only for addresses that are not in the filter."""
    block, mask = _block_and_mask(address, n_blocks)
    return F.get(blocks, block).bitwiseAND(mask) == mask


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """All pages with ``host``, ``path``, the ``rule`` that fits and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains.  A path that ends in ``/`` covers all below it, an empty or NULL one the whole
    host, any other the page itself.  The longest fitting rule counts, of equally long ones that
    of the longer host, and of the verdicts of a rule listed twice the one that sorts last.
    Rules without a host or verdict fit nothing.  A page that no rule fits, one without an
    address too, has a NULL rule and the verdict ``unlisted``.  Columns of ``pages`` that have
    the name of a new one are replaced; repeated rows stay.
    """
    spark = pages.sparkSession
    rule_host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    listed = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        rule_host.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    is_page = ~(F.col("path").endswith("/") | (F.col("path") == ""))
    size = listed.agg(
        F.count(F.lit(1)), F.max(F.size(F.split("host", r"\."))), F.max(_slashes(F.col("path"))),
        F.max(F.when(is_page, _slashes(F.col("path")))), F.sum(F.octet_length(F.concat("host", "path", "verdict"))),
    ).first()
    n_rules, labels, depth, page_depth, n_bytes = (x or 0 for x in size)
    n_blocks = min(MAX_BLOCKS, 1 << max(0, n_rules * BITS_PER_ADDRESS // 64).bit_length())
    listed = listed.groupBy(F.concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict"), F.max(F.length("host")).alias("of_host"))

    # Addresses that no rule can tell apart are judged once: the end of the host and the
    # beginning of the path, as far as any rule reaches.
    host, path = host_and_path(F.col(f"`{url}`"))
    place, best, fits, says = spare_names(pages, "place", "best", "fits", "says")
    reach = _folder(path, F.least(_slashes(path), F.lit(depth)))
    if page_depth:  # some rules name single pages
        reach = F.when(_slashes(path) <= page_depth, path).otherwise(reach)
    at = F.concat(_tail(host, F.lit(max(1, labels))), reach)

    places = pages.select(at.alias("at")).distinct().select(
        "at", F.substring_index("at", "/", 1).alias("host"),
        F.expr("substring(at, length(substring_index(at, '/', 1)) + 1)").alias("path"))
    hosts = F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))), lambda n: _tail(F.col("host"), n))
    folders = F.transform(F.sequence(F.lit(0), _slashes(F.col("path"))), lambda n: _folder(F.col("path"), n))
    looked_up = places.select(
        "at", F.explode(hosts).alias("host"), F.array_distinct(F.array_append(folders, F.col("path"))).alias("paths")
    ).select("at", F.explode(F.transform("paths", lambda path: F.concat("host", path))).alias("rule"))
    blocks = bloom_filter(listed.select("rule"), n_blocks).scalar()
    possible = looked_up.where(may_hold(blocks, F.col("rule"), n_blocks))
    exact = possible.join(listed.hint("broadcast" if n_bytes <= BROADCAST_BYTES else "shuffle_hash"), "rule")
    # Most lists fit few of the places: then the pages stay where they are.
    best = stored(exact.groupBy(F.col("at").alias(place)).agg(
        F.max(F.struct(F.length("rule").alias("length"), "of_host", "rule", "verdict")).alias(best)
    ).select(place, f"{best}.rule", f"{best}.verdict").toDF(place, fits, says), "url-verdicts")
    n_bytes = best.agg(F.sum(F.octet_length(F.concat(*best.columns)))).first()[0] or 0
    if n_bytes <= BROADCAST_BYTES:
        best = F.broadcast(best)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.withColumn(place, at).join(best, place, "left").select(
        *kept, host.alias("host"), path.alias("path"), F.col(fits).alias("rule"),
        F.coalesce(says, F.lit(unlisted)).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Verdict on the address of every page, by default under the language-edition rules."""
    pages = spark.read.parquet(path_join(tables_dir, "pages.parquet")).select("page_id", "url")
    rules = rules or spark.createDataFrame(EDITIONS, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


JUDGE_PAGES_SQL = f"""
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
                   '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
         coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
  FROM pages),
rules(host, path, verdict) AS (VALUES {', '.join(map(str, EDITIONS))}),
fits AS (
  SELECT page_id, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
         max_by(r.verdict, length(r.host || r.path)) AS verdict
  FROM parts p JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  GROUP BY page_id)
SELECT p.page_id, p.host, p.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN fits f USING (page_id)
"""
