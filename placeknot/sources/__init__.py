"""Readers for the inputs and writers for tables, CSV exports and Markdown reports."""
