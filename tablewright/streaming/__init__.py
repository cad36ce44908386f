"""Streaming jobs over arriving files (deduplication, per-minute windows, merges into target
tables) and the batch split of late rows."""
