"""Batch and streaming fraud detection and reporting for telephone call records on Spark."""

__version__ = "0.1.0"
