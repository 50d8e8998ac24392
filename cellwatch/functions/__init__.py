"""Column functions: pure ``Column -> Column`` expressions that stay inside codegen."""

from cellwatch.functions.identifiers import (
    cell_from_index, province_from_site, sector_from_cell, site_from_cell,
)
