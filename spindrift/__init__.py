"""Coastal weather analytics and storm prediction on Apache Spark."""

__version__ = "0.1.0"
