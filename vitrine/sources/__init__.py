"""Sources and sinks: Parquet source folders, CSV exports, JDBC databases and
the layered table store."""

from vitrine.sources.tables import SourceTables, read_source, source_path

__all__ = ["SourceTables", "read_source", "source_path"]
