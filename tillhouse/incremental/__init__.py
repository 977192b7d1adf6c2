"""Incremental loads that merge new uploads into existing tables without a full rebuild."""
