"""Spark jobs and reports for retail sales, daily payments and a user directory."""

__version__ = "0.1.0"
