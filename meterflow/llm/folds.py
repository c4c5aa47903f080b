"""Splitting documents into a part to learn from and a part held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """A fixed fold number per id: CRC-32 of the id as text, modulo ``folds``. NULL for a null id."""
    return F.crc32(id_col.cast("string")) % folds
