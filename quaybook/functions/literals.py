"""Build array literals for query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a typed array literal, sent to the JVM in bulk; ``F.lit`` sends values one by one."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
