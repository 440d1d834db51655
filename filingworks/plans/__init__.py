"""Batch jobs that clean, join, audit, store and report filings."""
