"""Reproducible surrogate keys.

An id is the MD5 of the entity name and the key parts, written as
8-4-4-4-12 lower-case hex.  The same key always gives the same id, whatever
the partitioning, row order or run time, so a retried or replayed load writes
exactly the same rows.

Each part is written as 'v' + value, or 'n' for NULL, and parts are joined by
the unit separator chr(31), so NULL never collides with any text and no two
part lists share an encoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR = chr(31)
_UUID_PARTS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))  # start and length within the hash


def _part(c: Column) -> Column:
    return F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit("n"))


def stable_uuid(entity: str, *parts: Column) -> Column:
    """Name-based UUID text of `entity` and the given key columns."""
    h = F.md5(F.concat_ws(_SEPARATOR, F.lit(entity), *[_part(p) for p in parts]))
    return F.concat_ws("-", *[F.substring(h, start, length) for start, length in _UUID_PARTS])
