"""Reading the portfolio inputs and saved outputs."""

from estatebook.sources.catalog import Catalog, read_catalog, read_table

__all__ = ["Catalog", "read_catalog", "read_table"]
