"""Repeatable pseudo-random keys from MD5, identical on any partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_unit(seed: int, *parts: Column) -> Column:
    """First 8 hex digits of MD5("seed|part|..."), as an unsigned integer over 2^32.

    The value depends only on the row's own fields, so splits and samples are
    the same whatever the partitioning or row order.
    """
    return md5_prefix(seed, *parts) / F.lit(4294967296.0)


def md5_prefix(seed: int, *parts: Column) -> Column:
    """First 8 hex digits of MD5("seed|part|...") as a BIGINT in [0, 2^32)."""
    text = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
