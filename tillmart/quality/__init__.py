"""Data quality checks and audit summaries.

Checks return their results as DataFrames. ``require_*`` functions run a check and raise on failure.
"""
