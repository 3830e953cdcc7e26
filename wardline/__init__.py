"""Spark jobs that compute readmission risk scores from monthly health-record extracts."""

__version__ = "0.1.0"
