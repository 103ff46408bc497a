"""Differences between two versions of a table with a unique key, and their application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionprep.operators.corpus import check_mergeable, q


def version_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is ``added``, ``removed`` or ``changed`` from the old version to the new.

    The columns are those of ``new`` behind ``change``: the new row's values, for a removed key
    the old row's.  All values compare exactly and NULL equals NULL, in keys too.  A version that
    holds a key twice fails the job.  Both versions meet in one aggregate on the key.
    """
    check_mergeable(old, new)
    keys = list(keys)
    rest = [c for c in new.columns if c not in keys]
    packed = F.struct(*[q(c) for c in rest])
    sides = old.select(*map(q, keys), packed.alias("_old"), F.lit(None).cast(new.select(packed).schema[0].dataType).alias("_new"))
    sides = sides.union(new.select(*map(q, keys), F.lit(None).cast(old.select(packed).schema[0].dataType), packed))
    both = sides.groupBy(*map(q, keys)).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"),
        F.greatest(F.count("_old"), F.count("_new")).alias("_n"))
    change = (
        F.when(F.col("_n") > 1, F.raise_error(F.lit(f"a version holds a key of {keys} twice")))
        .when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    latest = F.coalesce("_new", "_old")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "change", *[q(c) if c in keys else latest[c].alias(c) for c in new.columns])


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The new version, from the old one and its changes."""
    condition = F.lit(True)
    touched = changes.select(*[q(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    for i, key in enumerate(keys):
        condition = condition & q(key).eqNullSafe(F.col(f"_key{i}"))
    return old.join(touched, condition, "left_anti").unionByName(changes.where("change <> 'removed'").drop("change"))
