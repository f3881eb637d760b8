"""Streaming jobs. Each ``start_*`` function is non-blocking and resumes from its checkpoint.

``every`` sets the trigger interval, five seconds by default. With ``every=None`` a job processes
all available input and then stops, which suits backfills and scheduled runs.
"""
