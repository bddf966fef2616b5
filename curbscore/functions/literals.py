"""Helpers for embedding small Python values in a query as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from a list, avoiding the JVM call per element made by ``F.lit``."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
