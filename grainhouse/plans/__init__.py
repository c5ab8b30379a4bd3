"""Warehouse-wide jobs: build, publish, document and refresh."""
