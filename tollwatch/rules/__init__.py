"""Detection rules that map calls to alerts, with one definition for both batch and streaming."""
