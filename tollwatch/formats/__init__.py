"""Parsing and serialization between raw lines or messages and typed calls and alerts.

Row-level transforms support both batch and streaming DataFrames and never fail on bad input:
unparseable values become null, and malformed records are flagged for quarantine.
"""
