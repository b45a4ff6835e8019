"""Readers for landed data and writers for tables, reports and intermediate results."""
