"""Readers and writers for the tables and raw text formats."""
