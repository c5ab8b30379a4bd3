"""Anomaly detection for issues that rule-based checks miss: per-item outliers and unusual daily volumes."""
