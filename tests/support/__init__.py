"""Shared test data builders, comparison helpers and reference formulas."""
