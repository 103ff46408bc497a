"""Corpus operators: projection, column swap, union, dedup, score join, ordering.

Everything here is built from DataFrame operators, so it stays inside whole-stage
code generation and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from captionprep.config import work_root


def q(name: str) -> Column:
    """A column by exact name; names may contain spaces or dots."""
    return F.col(f"`{name}`")


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[q(c) for c in columns])


def swap_columns(df: DataFrame, a: str = "WIDTH", b: str = "HEIGHT") -> DataFrame:
    """Exchange the values of columns ``a`` and ``b``.

    Names, types and positions of every column stay as they are, whatever other
    columns (such as ``h`` or ``w``) the table holds.  Swapping twice gives the
    input back.  The two columns must have the same type.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if types[a] != types[b]:
        raise TypeError(f"cannot swap {a} ({types[a]}) with {b} ({types[b]})")
    out = []
    for c in df.columns:
        if c == a:
            out.append(q(b).alias(a))
        elif c == b:
            out.append(q(a).alias(b))
        else:
            out.append(q(c))
    return df.select(*out)


def union_all(
    first: DataFrame,
    second: DataFrame,
    by_name: bool = True,
    allow_missing: bool = True,
) -> DataFrame:
    """Append ``second`` to ``first``, repeats kept.

    By name (the default) each value goes to the column of the same name and
    columns one side lacks are NULL for its rows; the result keeps ``first``'s
    column order, then columns only ``second`` has.  By position the columns are
    paired in order, as a plain SQL ``UNION ALL`` does.
    """
    if by_name:
        return first.unionByName(second, allowMissingColumns=allow_missing)
    return first.union(second)


def schema_comparison(first: DataFrame, second: DataFrame) -> list[tuple]:
    """Per column name: type and 1-based position in each table, or None where absent."""
    a = {f.name: (f.dataType.simpleString(), i + 1) for i, f in enumerate(first.schema.fields)}
    b = {f.name: (f.dataType.simpleString(), i + 1) for i, f in enumerate(second.schema.fields)}
    names = list(a) + [n for n in b if n not in a]
    rows = []
    for n in names:
        ta, pa = a.get(n, (None, None))
        tb, pb = b.get(n, (None, None))
        rows.append((n, ta, tb, pa, pb))
    return rows


SCHEMA_COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("main_type", T.StringType()),
        T.StructField("additional_type", T.StringType()),
        T.StructField("main_position", T.IntegerType()),
        T.StructField("additional_position", T.IntegerType()),
    ]
)


def check_mergeable(first: DataFrame, second: DataFrame) -> None:
    """Fail when a column present in both tables has different types."""
    clashes = [
        (n, ta, tb)
        for n, ta, tb, _, _ in schema_comparison(first, second)
        if ta is not None and tb is not None and ta != tb
    ]
    if clashes:
        raise TypeError(f"columns with different types in the merge inputs: {clashes}")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] = ("URL", "TEXT"),
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per distinct key; keys compare exactly and NULL equals NULL.

    Without ``order_by`` the survivor is any one row of the key.  With it the
    survivor is the row that sorts first by ``order_by``, then by every other
    column in table order, ascending with NULL first.

    Both forms are aggregates with a map-side partial step, so a key held by
    a third of all rows is reduced to one row per task before the shuffle, and no
    task ever sorts a whole key group (which a ``row_number`` window would).
    """
    keys = list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    # Key columns are equal within a group, so they add nothing to the order and
    # stay out of the packed row; the aggregate shuffles only the other columns.
    order = [c for c in order_by if c not in keys]
    rest = [c for c in df.columns if c not in order and c not in keys]
    names = order + rest
    packed = F.struct(*[q(c).alias(f"c{i}") for i, c in enumerate(names)])
    survivors = df.groupBy(*[q(k) for k in keys]).agg(F.min(packed).alias("_survivor"))
    return survivors.select(
        *[q(c) if c in keys else F.col(f"_survivor.c{names.index(c)}").alias(c) for c in df.columns]
    )


def survivor_order(df: DataFrame, first: str = "SAMPLE_ID") -> list[str]:
    """The fixed survivor order: ``first``, then every other column in table order."""
    return [first] + [c for c in df.columns if c != first]


def append_new_rows(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = ("URL", "TEXT"),
    order_by: Sequence[str] | None = ("SAMPLE_ID",),
) -> DataFrame:
    """Add to ``existing`` one row for each key of ``batch`` it does not hold yet.

    Existing rows are never replaced.  Batch columns are matched by name; columns
    the batch lacks are NULL.  Key equality treats NULL as equal to NULL (a
    null-safe anti-join), matching the dedup rule.  A column with another type in the batch
    is an error.
    """
    check_mergeable(existing, batch)
    keys = list(keys)
    batch = existing.limit(0).unionByName(batch, allowMissingColumns=True)
    fresh = dedup_by_key(batch, keys, order_by)
    present = existing.select(*[q(k).alias(f"_k{i}") for i, k in enumerate(keys)]).dropDuplicates()
    cond = None
    for i, k in enumerate(keys):
        c = q(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    new_rows = fresh.join(present, cond, "left_anti")
    return existing.unionByName(new_rows)


def attach_scores(
    corpus: DataFrame,
    scores: DataFrame,
    key: str = "hash",
    value: str = "prediction",
    hot_key_rows: int | None = 1_000_000,
    rows_per_salt: int = 1_000_000,
    sample_fraction: float = 0.01,
    sample_seed: int = 17,
    null_spread: int = 1024,
) -> DataFrame:
    """Left outer equi-join of ``scores[value]`` onto ``corpus`` by ``key``.

    Repeated corpus rows and keys scored twice multiply; rows with no score, or a
    NULL key, appear once with a NULL score.  The key becomes the first column.

    One scan of the corpus and one shuffle join on ``(key, _salt)``; the score
    table is never forced into a broadcast (the planner broadcasts it only when
    its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``).  Skew is
    salted away:

    * rows with a NULL key cannot match; a salt from a hash of the row spreads
      them over ``null_spread`` join keys, instead of one partition;
    * hot keys are estimated from a seeded sample of the key column
      (``sample_fraction``; 1.0 counts exactly): a key estimated at more than
      ``hot_key_rows`` rows gets ``ceil(rows / rows_per_salt)`` salts.  Each of its
      corpus rows takes one salt from a hash of the row, and its score rows are
      repeated once per salt, so its rows spread over that many tasks.  There are
      at most about corpus rows / ``hot_key_rows`` hot keys, few enough to broadcast.

    Salts change only where rows are joined, never the result: every corpus row
    meets all score rows of its key exactly once.  ``hot_key_rows=None`` salts no
    key (NULL keys are still spread).
    """
    side = scores.select(q(key), q(value)).where(q(key).isNotNull())
    others = [c for c in corpus.columns if c != key]
    cols = [q(key)] + [q(c) for c in others] + [q(value)]
    row_hash = F.xxhash64(*[q(c) for c in corpus.columns])
    null_salt = F.pmod(row_hash, F.lit(int(null_spread))).cast("int")

    hot = None
    if hot_key_rows is not None:
        spark = corpus.sparkSession
        work_root(spark)
        keys = corpus.select(q(key)).where(q(key).isNotNull())
        if sample_fraction < 1.0:
            keys = keys.sample(fraction=float(sample_fraction), seed=int(sample_seed))
        estimate = F.col("_n") / F.lit(float(min(sample_fraction, 1.0)))
        n_salts = F.greatest(F.lit(2), F.ceil(estimate / F.lit(rows_per_salt))).cast("int")
        hot = (
            keys.groupBy(q(key)).agg(F.count(F.lit(1)).alias("_n"))
            .where(estimate > F.lit(hot_key_rows))
            .select(q(key), n_salts.alias("_salts"))
            .checkpoint(eager=True)
        )

    # Score rows are repeated once per salt of their key (one salt for keys that
    # are not hot).  The salts come from a generator, so the planner keeps them
    # in the join key; a literal salt would be folded into a join filter and the
    # shuffle would partition by the key alone.
    if hot is None:
        left = corpus.withColumn("_salt", F.when(q(key).isNull(), null_salt).otherwise(F.lit(0)))
        right = side.select(q(key), q(value), F.explode(F.sequence(F.lit(0), F.lit(0))).alias("_salt"))
    else:
        salts = F.coalesce(F.col("_salts"), F.lit(1))
        right = side.join(F.broadcast(hot), key, "left").select(
            q(key), q(value), F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
        )
        salt = (
            F.when(q(key).isNull(), null_salt)
            .when(F.col("_salts").isNotNull(), F.pmod(row_hash, F.col("_salts")).cast("int"))
            .otherwise(F.lit(0))
        )
        left = corpus.join(F.broadcast(hot), key, "left").withColumn("_salt", salt).drop("_salts")
    return left.join(right, [key, "_salt"], "left").select(*cols)


def seeded_sort_key(seed: int | str, columns: Sequence[str]) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' + key``.

    One key column is rendered as its plain string (a bigint in decimal); several
    are rendered as a JSON object, which keeps NULLs apart from values.
    """
    columns = list(columns)
    if len(columns) == 1:
        text = q(columns[0]).cast("string")
    else:
        text = F.to_json(F.struct(*[q(c) for c in columns]))
    return F.md5(F.concat(F.lit(f"{seed}:"), text))


def shuffle_rows(
    df: DataFrame,
    seed: int | str,
    key_columns: Sequence[str],
    partitions: int,
    sort_key: str = "_shuffle_key",
) -> DataFrame:
    """Put the rows in a repeatable random order over ``partitions`` partitions.

    The order is that of the seeded hash of the key columns (``seeded_sort_key``),
    over the whole output, whatever the input partitioning.  The hash is uniform, so
    its first digits name each row's partition: the partitions are even ranges of the
    hash without a sampling pass, and one exchange does it.

    The sort key is kept as the last column; drop it before writing if unwanted.
    """
    keyed = df.withColumn(sort_key, seeded_sort_key(seed, key_columns))
    prefix = F.conv(F.substring(sort_key, 1, 8), 16, 10).cast("bigint")
    partition = F.floor(prefix * F.lit(int(partitions)) / F.lit(1 << 32)).cast("int")
    return keyed.repartitionById(int(partitions), partition).sortWithinPartitions(
        F.col(sort_key), *[q(c) for c in key_columns]
    )


def shuffled_positions(
    df: DataFrame,
    seed: int | str,
    key_columns: Sequence[str],
    position: str = "position",
    prefix_hex_digits: int = 4,
) -> DataFrame:
    """Each row's 0-based place in the seeded random order of ``shuffle_rows``.

    The hash's first hex digits name a bucket (65,536 for four digits); MD5
    spreads rows evenly over them.  A row's position is the number of rows in
    earlier buckets plus its rank inside its own bucket.  The bucket-count table
    has a fixed size, so broadcasting it is safe, and no step funnels all rows
    through one task.  Keys should be unique, as a row identifier is.
    """
    keyed = df.withColumn("_k", seeded_sort_key(seed, key_columns)).withColumn(
        "_b", F.conv(F.substring("_k", 1, prefix_hex_digits), 16, 10).cast("int")
    )
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b",
        (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    tie = [q(c) for c in key_columns]
    within = Window.partitionBy("_b").orderBy(F.col("_k"), *tie)
    ranked = keyed.withColumn("_r", F.row_number().over(within))
    out = ranked.join(F.broadcast(offsets), "_b").withColumn(
        position, (F.col("_offset") + F.col("_r") - 1).cast("bigint")
    )
    return out.select(*[q(c) for c in df.columns], position)


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly (round-robin) over ``partitions`` partitions, unchanged."""
    return df.repartition(int(partitions))


def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Rows per partition id ``0..partitions-1`` of ``df``, empty partitions included."""
    spark = df.sparkSession
    counted = df.select(F.spark_partition_id().alias("partition_id")).groupBy(
        "partition_id"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    ids = spark.range(int(partitions)).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(F.broadcast(counted), "partition_id", "left").select(
        "partition_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
