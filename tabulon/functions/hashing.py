"""Keyed-hash fractions for repeatable splits.

A row's share in [0, 1) is the first 8 hex digits of the MD5 digest of a key
text, read as an unsigned 32-bit integer and divided by 2^32.  It depends only
on the key, so a split made from it is the same on any partitioning, after a
retry and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_fraction(*parts: Column | str) -> Column:
    """MD5-based fraction of the text made by concatenating ``parts``.

    String arguments are literal text; pass columns with ``F.col``.  Numeric
    columns are rendered in decimal.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    digest = F.md5(F.concat(*cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
