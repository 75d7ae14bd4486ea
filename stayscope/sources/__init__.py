"""Table sources and sinks."""

from stayscope.sources.tables import load_table, TABLES
from stayscope.sources.sinks import TableStore

__all__ = ["load_table", "TABLES", "TableStore"]
