"""Readers and writers: feed tables, delivered CSV files, the transactions table."""
