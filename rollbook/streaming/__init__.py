"""Structured Streaming jobs that process the landing file listing as files arrive."""
