"""Readers and writers for tables, export files and the invoice topic."""
