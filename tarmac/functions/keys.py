"""Hashed keys."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL part of a surrogate key.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def null_key(parts: int, separator: str = "-") -> str:
    """The :func:`surrogate_key` of that many NULL parts, which all rows without them share."""
    return hashlib.md5(separator.join([NULL_KEY_TOKEN] * parts).encode()).hexdigest()


def surrogate_key(*cols: Column | str, separator: str = "-") -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``separator``.

    A NULL part is written as a fixed token, so the key is never NULL. The
    separator is not escaped: ``('a-b', 'c')`` and ``('a', 'b-c')`` collide
    unless another separator is chosen.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


def version_id(key: Column | str, updated_at: Column | str) -> Column:
    """Type-2 version id: MD5 of ``key|updated_at`` with microsecond time text."""
    key_col = F.col(key) if isinstance(key, str) else key
    ts_col = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    ts_text = F.date_format(ts_col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.md5(F.concat(F.coalesce(key_col.cast("string"), F.lit("")), F.lit("|"), F.coalesce(ts_text, F.lit(""))))
