"""Models trained on call history and analyst verdicts."""
