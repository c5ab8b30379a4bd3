"""Data quality checks, grain validation and audits for the raw extracts and the marts."""
