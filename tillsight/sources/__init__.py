"""Readers and writers for input tables, CSV files, JSON documents and stored tables."""
