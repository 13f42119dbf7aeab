"""Batch and streaming anomaly detection for card payments with Apache Spark."""

__version__ = "0.1.0"
