"""Column-level functions for raw field parsing, date arithmetic and HTML link extraction."""
