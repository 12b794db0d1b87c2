"""Reusable DataFrame steps: one row per key, returns, ranking, checks, daily bars."""
