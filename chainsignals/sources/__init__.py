"""Declared schemas, landed-table readers, bar pages and result writers."""
