"""Checksums for detecting changes in a group of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64


def rows_digest(*columns: str) -> Column:
    """Aggregate `columns` into a checksum independent of row order. Partial checksums can be merged by summing."""
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent null column.
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)"))
