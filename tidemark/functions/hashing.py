"""Column hashing for sharing tables without their raw values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each chosen text column by the lower-case hex MD5 of its UTF-8 bytes.

    Null stays null and the empty string hashes like any other value. Other columns, the
    column order and the row count are unchanged.
    """
    chosen = list(columns)
    missing = [c for c in chosen if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumns({c: F.md5(F.encode(F.col(c), "UTF-8")) for c in chosen})
