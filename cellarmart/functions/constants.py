"""Large literals, each sent to the JVM as one string because ``lit`` and ``isin`` make several Py4J calls per value."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from ``values``."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def filter_items_in(column: str, allowed_values: Sequence[str]) -> Column:
    """Filter a string array to the items in ``allowed_values``, which Spark stores as a hash set."""
    # Hex-encode the strings to avoid escaping. NULL keeps the IN clause valid when the list is empty.
    literals = [
        "NULL",
        *(f"string(X'{value.encode().hex()}')" for value in allowed_values),
    ]
    return expr(f"filter(`{column}`, item -> item IN ({', '.join(literals)}))")
