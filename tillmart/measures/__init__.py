"""Shared business measure definitions: additive totals, derived ratios, and aggregation of both to any grain."""
