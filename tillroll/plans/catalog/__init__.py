"""Catalog and category jobs: change history, coverage and referential integrity checks."""
