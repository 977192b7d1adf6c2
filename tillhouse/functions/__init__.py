"""Column expressions for the warehouse's row-level transformations and validation."""
