"""Vector expressions over ``array<float>`` embeddings, evaluated in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot_product(a, b) -> Column:
    """Sum of element products, left to right in double, not normalised.

    Vectors of unequal length would give NULL (``zip_with`` pads with NULL);
    callers validate lengths first.
    """
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def l2_norm(a) -> Column:
    """Square root of the sum of squared elements, in double."""
    return F.sqrt(
        F.aggregate(
            _col(a), F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double") * v.cast("double")
        )
    )


def has_nan(a) -> Column:
    """True when some element is NaN."""
    return F.exists(_col(a), lambda v: F.isnan(v))
