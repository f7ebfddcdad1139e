"""Cleaning, loading and reporting of training-programme records on Apache Spark."""

__version__ = "0.1.0"
