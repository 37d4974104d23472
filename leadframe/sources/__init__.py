"""Table sources (declared-schema parquet reads) and sinks (append, atomic rewrite)."""

from leadframe.sources.tables import LEAD_TABLES, SCHEMAS, Tables, load, table_path

__all__ = ["LEAD_TABLES", "SCHEMAS", "Tables", "load", "table_path"]
