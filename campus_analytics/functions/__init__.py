"""Scalar column expressions: coercion, labels, grades, bands and rounding."""
