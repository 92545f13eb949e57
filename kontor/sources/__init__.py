"""Sources: the dump tables and the write-request log."""

from .tables import Tables, as_tables, read_table, table_path

__all__ = ["Tables", "as_tables", "read_table", "table_path"]
