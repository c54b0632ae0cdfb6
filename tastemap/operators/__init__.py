"""Relational operators: cleaning, profiling, encoding, splits, models, metrics."""
