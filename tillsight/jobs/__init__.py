"""Batch jobs that compose operators to publish files or update stored tables."""
