"""Readers and writers: raw tables, zip archives, stored tables and CSV reports."""
