"""Identifier mining over literature corpora, expressed as Spark DataFrame jobs.

The package reads article files and citation records, cuts them into
segments, applies catalogs of regular-expression rules and builds exports
and frequency reports from the resulting match rows.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
