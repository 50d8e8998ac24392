"""Value cleaning shared by readers and operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwatch.constants import MISSING_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Null for the text tokens that mean "missing" (``NA``, ``N/A``, empty)."""
    col = _col(c)
    return F.when(~col.isin(*tokens), col)


def nan_to_null(c: str | Column) -> Column:
    """Null for NaN, so counts and means skip it as they skip null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
