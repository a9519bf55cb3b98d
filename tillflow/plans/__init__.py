"""Queries as functions of (spark, root), the batch jobs, and the lazily built layers."""
