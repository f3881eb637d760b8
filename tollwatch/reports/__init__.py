"""Panel queries for the alerts dashboard and the calls dashboard."""
