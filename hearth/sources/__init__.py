"""Reading the input tables and writing or reading job outputs."""

from hearth.sources.tables import income_rows, listing_rows, listing_year_rows, read_table

__all__ = ["income_rows", "listing_rows", "listing_year_rows", "read_table"]
