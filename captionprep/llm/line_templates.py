"""Removal of boilerplate lines by templates.

Lines such as notices and menus recur across documents with small changes: a date, a name,
a number.  A shallow tree sorts lines by their number of words and then by their first
words, where digits stand for any digits.  The lines that meet in a leaf share templates:
at each position a word that many of them have, or a gap where they differ.  A line is
boilerplate if it follows a template that recurs and its leaf turns up in different
documents.

Copies, exact or changed a little, are one document.  Seen from a notice, a document's own
lines are those that are much rarer than the notice, in their phrases as well, since a line
with a changed word still has other phrases in common with its copies.  A changed copy has
hardly any such lines, so it speaks for none of its lines, and copies of a document with a
notice share their own lines, so they speak for the notice once.  Neighbouring lines play no
part, so all lines of a longer notice are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from captionprep.config import path_join
from captionprep.llm.graph import spare_names, stored

LEADING_WORDS = 3
MIN_DOCUMENTS = 10  # different documents that a leaf turns up in
MIN_OWN = 0.3  # of a document's characters, in lines that are much rarer than the one in question
RARER = 3  # halvings that make a line much rarer
PHRASE_LENGTH = 20  # characters; shorter phrases recur by chance
MIN_SHARE = 0.5  # of a leaf's lines that have the same word at a position, for the leaf's own template
PART_SHARE = 0.01  # the same for the templates of a part of its lines; there are a hundred words a position at most
MIN_FIXED = 0.7  # of a template's positions and of a line's words that agree with it

_VISIBLE = r"\S"
# Phrases end where the text says so, not after a number of words, so that a word put in moves no other end.
_PHRASE_ENDS = r"[.,;:!?] *| (?=[a-dA-D])"


def _leaf(line: Column) -> Column:
    """Leaf of a line: its number of words and its first words with digits masked."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    leading = F.regexp_replace(F.substring_index(line, " ", LEADING_WORDS), r"\d+", "0")
    return F.xxhash64(spaces, leading)


def _lines(texts: DataFrame) -> DataFrame:
    """Rows of (text_hash, line, leaf) for the lines of each text that are not blank."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(_VISIBLE))
    return texts.select("text_hash", F.explode(lines).alias("line")).withColumn("leaf", _leaf(F.col("line")))


def _marks(line: Column) -> Column:
    """Hashes that copies of a line have in common: its leaf first, then its longer phrases."""
    phrases = F.filter(F.split(line, _PHRASE_ENDS), lambda x: F.length(x) >= PHRASE_LENGTH)
    return F.concat(F.array(_leaf(line)), F.transform(phrases, lambda x: F.xxhash64(x)))


def _spread_leaves(texts: DataFrame) -> DataFrame:
    """The leaves that turn up in at least ``MIN_DOCUMENTS`` different documents."""
    lines = F.array_distinct(F.filter(F.split("text", "\n"), lambda x: x.rlike(_VISIBLE)))
    # A filter on the number of lines would work out all marks once more.
    marked = texts.where(F.col("text").rlike(_VISIBLE)).select("text_hash", F.transform(
        lines, lambda x: F.struct(F.length(x).alias("size"), _marks(x).alias("marks"))).alias("lines"))
    marked = stored(marked.dropDuplicates(["text_hash"]), "line-marks")
    # A mark's level is how often its number of texts can be halved.  Most marks have one text.
    shared = (
        marked.select(F.explode(F.array_distinct(F.flatten("lines.marks"))).alias("mark"))
        .groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
        .select("mark", F.floor(F.log2("n")).cast("int").alias("level"))
    )
    length = F.aggregate("lines.size", F.lit(0), lambda a, b: a + b)
    placed = marked.select("text_hash", length.alias("length"), F.posexplode("lines").alias("at", "line")).select(
        "text_hash", "length", "at", "line.size", F.col("line.marks")[0].alias("leaf"), F.explode("line.marks").alias("mark"))
    levels = (
        placed.join(stored(shared, "shared-marks"), "mark").groupBy("text_hash", "length", "at", "size", "leaf")
        .agg(F.max(F.struct("level", "mark")).alias("top"))
        .groupBy("text_hash", "length", F.col("top.level").alias("level"))
        .agg(F.collect_set("leaf").alias("leaves"), F.sum("size").alias("n"), F.min("top.mark").alias("mark"))
    )
    by_level = Window.partitionBy("text_hash").orderBy("level")
    rarer = by_level.rangeBetween(Window.unboundedPreceding, -RARER)
    others = by_level.rangeBetween(1 - RARER, Window.unboundedFollowing)
    # Copies have the most frequent of their own lines in common, whatever was changed in each.
    judged = levels.withColumn("own", F.col("length") - F.sum("n").over(others)).withColumn(
        "document", F.coalesce(F.last("mark").over(rarer), "text_hash"))
    return (
        judged.where((F.col("own") >= MIN_OWN * F.col("length"))
                     & (F.col("level") >= int(math.log2(MIN_DOCUMENTS))))
        .select(F.explode("leaves").alias("leaf"), "document").distinct()
        .groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("leaf")
    )


def recurring_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Rows of (text_hash, line_hash): the boilerplate lines of each distinct text."""
    texts = documents.select(F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    lines = _lines(texts)
    # Few leaves are left.  Stored, their size is known, and most lines go before any line moves.
    leaves = stored(_spread_leaves(texts), "leaves")
    # Equal lines are counted together before anything is compared, those of equal texts once.
    distinct = lines.join(leaves, "leaf").distinct().groupBy("leaf", "line").agg(F.count("*").alias("n"))
    distinct = stored(distinct, "leaf-lines")
    distinct = distinct.join(distinct.groupBy("leaf").agg(F.sum("n").alias("n_leaf")), "leaf")
    words = distinct.select("leaf", "n_leaf", "n", F.posexplode(F.split("line", " ")).alias("at", "word"))
    common = (
        words.withColumn("word", F.regexp_replace("word", r"\d+", "0"))
        .groupBy("leaf", "n_leaf", "at", "word").agg(F.sum("n").alias("n"))
        .where((F.col("n") > MIN_SHARE * F.col("n_leaf"))
               | (F.col("n") >= F.greatest(F.lit(MIN_DOCUMENTS), PART_SHARE * F.col("n_leaf"))))
    )
    place = F.struct(F.col("at"), F.col("word"))
    templates = common.groupBy("leaf").agg(
        F.collect_set(F.when(F.col("n") > MIN_SHARE * F.col("n_leaf"), place)).alias("template"),
        F.collect_set(place).alias("common"))
    own = F.transform(F.split("line", " "), lambda w, i: F.struct(
        i.alias("at"), F.regexp_replace(w, r"\d+", "0").alias("word")))
    # The words that a line shares with many others of its leaf make its template; it recurs
    # if enough lines share all of them.
    followed = distinct.join(templates, "leaf").select(
        "leaf", "line", "n", F.size(own).alias("size"), F.size(F.array_intersect(own, "template")).alias("agreeing"),
        F.array_intersect(own, "common").alias("shared"))
    alike = F.sum("n").over(Window.partitionBy("leaf", F.xxhash64("shared")))
    boilerplate = followed.withColumn("alike", F.when(F.size("shared") >= MIN_FIXED * F.col("size"), alike)).where(
        (F.col("agreeing") >= MIN_FIXED * F.col("size")) | (F.col("alike") >= MIN_DOCUMENTS)
    ).select(F.xxhash64("line").alias("line_hash"))
    boilerplate = stored(boilerplate.distinct(), "boilerplate")
    return (
        lines.select("text_hash", F.xxhash64("line").alias("line_hash"))
        .join(boilerplate, "line_hash").select("text_hash", "line_hash").distinct()
    )


def drop_recurring_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with boilerplate lines taken out of ``text``, all other columns as they are.

    A text that is all boilerplate becomes empty; NULL stays NULL; blank lines stay.
    """
    own_text, lines = spare_names(documents, "own_text", "lines")
    found = recurring_lines(documents, text).groupBy(F.col("text_hash").alias(own_text)).agg(
        F.collect_set("line_hash").alias(lines))
    # This table grows with the corpus, so it is never broadcast: the plan is the same at any size.
    found = stored(found, "found-lines").hint("merge")
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(lines, F.xxhash64(x)))
    cleaned = F.when(F.col(lines).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    joined = documents.join(found, F.xxhash64(text) == F.col(own_text), "left")
    return joined.withColumn(text, cleaned).select(*documents.columns)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many characters that took."""
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    before = documents.select("doc_id", "text", F.length("text").alias("n_before"))
    return drop_recurring_lines(before).select(
        "doc_id", "text", (F.col("n_before") - F.length("text")).cast("long").alias("n_removed"))
