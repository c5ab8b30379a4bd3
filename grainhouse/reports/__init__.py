"""Warehouse reports for finance, operations and data owners."""
