"""Data-quality checks, profiles and reconciliations."""
