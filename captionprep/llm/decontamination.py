"""Search for test items inside documents, to keep benchmarks out of training data.

A document contains an item if it holds at least 80 percent of the item's distinct
five-word shingles, however long the document is.  Ordinary MinHash compares sets of
similar size; a short item leaves no mark on the signature of a long document.  So only
the items have signatures: an item keeps the smallest hashes of its shingles, as many as
can not all be missing from a document that contains it.  How many that is depends on the
item's size, so items are treated by size.  A document that holds none of an item's
signature is ruled out; the others are compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join
from captionprep.llm.graph import spare_names

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80


def with_shingles(rows: DataFrame, text: str, name: str, n: int = SHINGLE_WORDS) -> DataFrame:
    """Add the distinct hashes of the runs of ``n`` words of a text; none for NULL and shorter texts.

    Words are runs of letters and digits, in lower case.  Their hashes are a column of
    their own first, so that they are worked out once and not again for every shingle.
    """
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    words = F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>"))
    runs = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (n - 1), F.lit(0))),
        lambda _, i: F.xxhash64(F.slice("_words", i + 1, n)),
    )
    return rows.withColumn("_words", words).withColumn(name, F.array_distinct(runs)).drop("_words")


def item_signatures(items: DataFrame, percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """Rows of (hash, item): for each item the smallest hashes that cannot all be missing.

    Of ``n`` shingles a containing document lacks at most ``n - ceil(n * percent / 100)``,
    so one more than that always leaves a trace.
    """
    size = F.size("shingles")
    needed = F.ceil(size * percent / F.lit(100)).cast("int")
    smallest = F.slice(F.array_sort("shingles"), 1, size - needed + 1)
    return items.where(size > 0).select(F.explode(smallest).alias("hash"), "item")


def contained_items(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """All (text_hash, item_id) pairs of documents and the items they contain.

    Returns the 64-bit hash and the text of the document, the item's id, the number of
    shingles shared and of those the item has.  Items of fewer than five words, and NULL
    or empty texts, match nothing.  Repeated documents give one row per distinct text;
    items that repeat under several ids each count.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("_item"))
    items = with_shingles(items, "_item", "shingles").drop("_item")
    items = items.withColumn("item", F.xxhash64("shingles"))
    signatures = item_signatures(items, percent).distinct()
    # No document hash above the largest in any signature can match.
    ceiling = signatures.agg(F.max("hash")).first()[0]
    texts = documents.select(F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    below = F.filter("shingles", lambda h: h <= F.lit(ceiling).cast("long"))
    candidates = (
        with_shingles(texts, "text", "shingles").select("text_hash", F.explode(below).alias("hash"))
        .join(signatures, "hash").select("text_hash", "item").distinct()
    )
    found = candidates.groupBy("text_hash").agg(F.collect_set("item").alias("candidates"))
    suspects = with_shingles(texts.join(found, "text_hash").dropDuplicates(["text_hash"]), "text", "own")
    compared = (
        suspects.select("text_hash", F.explode("candidates").alias("item"), "own")
        .join(items, "item")
        .withColumn("n_shared", F.size(F.array_intersect("own", "shingles")))
        .withColumn("n_item", F.size("shingles"))
    )
    return compared.where(F.col("n_shared") * 100 >= F.col("n_item") * percent).select(
        "text_hash", "item_id", "n_shared", "n_item"
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no item of the benchmark, with all their columns."""
    (hit,) = spare_names(documents, "hit")
    hits = contained_items(documents, benchmark, text).select(F.col("text_hash").alias(hit)).distinct()
    return documents.join(hits, F.xxhash64(text) == F.col(hit), "left_anti")


def find_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items: one row per document and item."""
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    benchmark = spark.read.parquet(path_join(tables_dir, "benchmark.parquet"))
    hits = contained_items(documents, benchmark)
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return keyed.join(hits, "text_hash").select(
        "doc_id", "item_id", F.col("n_shared").cast("long"), F.col("n_item").cast("long"),
        (F.col("n_shared") / F.col("n_item")).alias("containment"),
    )
