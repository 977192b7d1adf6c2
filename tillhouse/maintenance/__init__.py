"""Warehouse maintenance: load rollback, personal data erasure and small-file compaction."""
