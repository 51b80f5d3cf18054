"""Readers for the HR tables and raw CSV drops, and table writers."""

from staffscope.sources.tables import HrTables, load_hr_tables, read_table
from staffscope.sources.sinks import write_table

__all__ = ["HrTables", "load_hr_tables", "read_table", "write_table"]
