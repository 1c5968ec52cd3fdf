"""Crosstally: questionnaire cleaning, tabulation and inference on Apache Spark."""

__version__ = "0.2.0"
