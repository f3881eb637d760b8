"""Batch analyses of the call history: tuning and auditing rules, and investigating alerts."""
