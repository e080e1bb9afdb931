"""Per-file and per-run planning, done before any record is rewritten."""
