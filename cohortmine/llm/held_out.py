"""The split between rows that models learn from and rows kept for judging them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One row in four, by the CRC-32 of the id's decimal text; false without an id."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % 4 == 2, F.lit(False))
