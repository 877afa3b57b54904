"""Naming rows of documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: SQL type of row_key().
ROW_KEY = "struct<a: long, b: long>"


def row_key() -> Column:
    """128 bits that name a row by its doc_id and text; rows equal in both have the same name."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit("b"), "doc_id", "text").alias("b"))
