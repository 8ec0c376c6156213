"""Reusable DataFrame operators: upserts and folds, as-of joins, the monthly mart shape."""
