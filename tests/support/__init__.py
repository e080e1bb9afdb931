"""Synthetic tables and pure-Python reference implementations for testing the jobs."""
