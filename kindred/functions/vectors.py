"""Array-of-float helpers for factor vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_nonzero_vector(features: Column) -> Column:
    """True when at least one factor differs from zero (an all-zero vector has no
    direction, so it can be neither an anchor nor a neighbour)."""
    return F.exists(features, lambda x: x != F.lit(0.0))
