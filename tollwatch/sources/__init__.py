"""Data sources for calls and alerts: files, landed tables and message topics."""
