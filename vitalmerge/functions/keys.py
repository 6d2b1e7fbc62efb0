"""Deterministic row keys.

A row key is the MD5 hex digest of its key columns rendered as text and joined by ``-``.
NULL renders as a sentinel (``concat_ws`` would otherwise skip it and ``('a', NULL)`` would
collide with ``(NULL, 'a')``), and timestamps render at microsecond precision so a key does not
depend on how the session prints timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "__null__"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_key_text(col: Column, dtype: T.DataType | None = None) -> Column:
    """Render one key column as text, timestamps at microsecond precision."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    return col.cast("string")


def surrogate_key(df_or_schema, *names: str) -> Column:
    """MD5 row key over the named columns of a DataFrame (or schema)."""
    schema = getattr(df_or_schema, "schema", df_or_schema)
    parts = []
    for name in names:
        dtype = schema[name].dataType if name in schema.names else None
        parts.append(F.coalesce(as_key_text(F.col(name), dtype), F.lit(NULL_TEXT)))
    return F.md5(F.concat_ws("-", *parts))
