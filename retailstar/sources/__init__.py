"""Sources and sinks: typed table reads, extracts, relational connectors, landing files."""

from retailstar.sources.tables import read_table

__all__ = ["read_table"]
