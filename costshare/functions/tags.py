"""Values of the JSON ``tags`` text of billing lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_value(tags: Column | str, key: str) -> Column:
    """Top-level ``key`` of the JSON object in ``tags`` as text.

    Null when ``tags`` is null, is not a well-formed JSON object, or lacks the
    key. The text is kept exactly as written: commas, spaces, non-ASCII.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    # As the only element of an array, so that text after the object is an error too.
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<struct<`{key}`: string>>", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, 0).getField(key))
