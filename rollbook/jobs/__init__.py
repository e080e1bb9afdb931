"""Batch jobs that update published files and tables."""
