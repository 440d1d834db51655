"""Spark jobs that load, report on and analyse SEC Form 3, 4 and 5 ownership filings."""

__version__ = "0.1.0"
