"""Reusable DataFrame operators: order rollups, ordered de-duplication,
size-checked lookups, rankings and data-quality profiles."""
