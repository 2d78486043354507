"""Append-only writers. Results always go to new folders; existing data is never overwritten or deleted."""
