"""Sinks that commit atomically and never delete existing data."""
