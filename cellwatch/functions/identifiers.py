"""Decoding of equipment identifiers into cell, site, sector and province codes.

An equipment index is a controller prefix, a delimiter and a cell code, for
example ``BSC07|KH0142A`` or ``B7_KH0142A``.  The delimiter is chosen by the raw
length of the index, not by its content: indexes longer than ten characters are
split on ``|``, shorter ones on ``_``.  The cell is the second piece with
surrounding white space removed; an index without a second piece (or a null
index) gives the unknown cell ``XX``.  Sites and sectors are substrings of the
cell, and the province is the first two characters of the site.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwatch.constants import UNKNOWN_CELL

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def index_token(index: str | Column) -> Column:
    """Second piece of the equipment index, or null when there is none.

    ``split`` takes a regular expression, so the pipe is escaped; ``get`` returns
    null for a missing piece instead of failing under ANSI mode.
    """
    idx = _col(index)
    pieces = F.when(F.length(idx) > 10, F.split(idx, r"\|")).otherwise(F.split(idx, "_"))
    return F.get(pieces, 1)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (blanks, tabs, Unicode)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def cell_from_index(index: str | Column) -> Column:
    """Cell code of an equipment index; ``XX`` when the index has no cell token."""
    return F.coalesce(strip_space(index_token(index)), F.lit(UNKNOWN_CELL))


def site_from_cell(cell: str | Column) -> Column:
    """Site code: the first six characters of a short cell, else characters 1-2 and 5-8."""
    c = _col(cell)
    return F.when(F.length(c) < 8, F.substring(c, 1, 6)).otherwise(
        F.concat(F.substring(c, 1, 2), F.substring(c, 5, 4)))


def sector_from_cell(cell: str | Column) -> Column:
    """Sector code: a short cell itself, else characters 1-2 and 5-9 (carrier digit dropped)."""
    c = _col(cell)
    return F.when(F.length(c) < 8, c).otherwise(
        F.concat(F.substring(c, 1, 2), F.substring(c, 5, 5)))


def province_from_site(site: str | Column) -> Column:
    """Province code: the first two characters of the site."""
    return F.substring(_col(site), 1, 2)


def with_decoded_index(df, index: str = "equipment_index"):
    """Add ``cell``, ``site``, ``sector`` and ``province`` decoded from ``index``."""
    return (df.withColumn("cell", cell_from_index(index))
              .withColumn("site", site_from_cell("cell"))
              .withColumn("sector", sector_from_cell("cell"))
              .withColumn("province", province_from_site("site")))
