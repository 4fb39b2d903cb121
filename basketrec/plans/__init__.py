"""Whole jobs and named queries taking (spark, root)."""
