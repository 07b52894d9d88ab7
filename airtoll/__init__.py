"""Analyze annual county air quality and mortality with Spark."""

__version__ = "0.1.0"
