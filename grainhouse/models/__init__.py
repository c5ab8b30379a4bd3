"""The star schema: staging, the unified time entries, dimensions and facts."""
