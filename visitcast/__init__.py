"""Conversion scoring of web visits on Apache Spark."""

__version__ = "0.1.0"
