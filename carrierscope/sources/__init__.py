"""Sources and sinks: landed tables, raw text formats and table writers."""

from carrierscope.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
