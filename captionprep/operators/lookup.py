"""Left join of a table with one row per key onto rows that may share a key by the million."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from captionprep.operators.corpus import q

ROWS_PER_SALT = 500_000
NULL_SPREAD = 1024


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_rows: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """All ``rows`` with the other columns of ``table``, NULL where it lacks their key.

    ``table`` has one row per key and says in its column ``key_rows``, which is left out of the
    result, how many of the ``rows`` hold the key.  A key with more than ``rows_per_salt`` of
    them is repeated in the table once for each so many, and its rows are spread over the
    repeats by a hash.  There is at most one such key for every ``rows_per_salt`` rows, so the
    list of them is small enough to broadcast.  Rows with a NULL in their key match nothing;
    they are spread as well.
    """
    keys, added = list(keys), [c for c in table.columns if c not in keys and c != key_rows]
    n_salts = F.ceil(q(key_rows) / F.lit(int(rows_per_salt))).cast("int")
    hot = table.where(q(key_rows) > rows_per_salt).select(*keys, n_salts.alias("_salts"))
    row_hash = F.xxhash64(*[q(c) for c in rows.columns])
    no_key = F.lit(False)
    for key in keys:
        no_key = no_key | q(key).isNull()
    salt = F.when(no_key, F.pmod(row_hash, F.lit(NULL_SPREAD))).when(
        F.col("_salts").isNotNull(), F.pmod(row_hash, F.col("_salts"))).otherwise(0)
    salted = rows.join(F.broadcast(hot), keys, "left").select(*[q(c) for c in rows.columns], salt.cast("int").alias("_salt"))
    repeated = table.select(
        *keys, *added, F.explode(F.sequence(F.lit(0), F.greatest(n_salts, F.lit(1)) - 1)).alias("_salt"))
    return salted.join(repeated, [*keys, "_salt"], "left").select(*[q(c) for c in rows.columns], *[q(c) for c in added])
