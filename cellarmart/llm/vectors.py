"""Column expressions on embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, greatest, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component. The result is never null."""
    # Spark orders NaN above infinity.
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < math.inf), lit(False)
    )


def vector_cost(length: Column) -> Column:
    """Return a vector's cost in components for block sizing, with a minimum to cover per-vector overhead."""
    return greatest(length, lit(64))
