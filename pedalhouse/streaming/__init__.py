"""Structured Streaming jobs that keep tables current as trips, files and snapshots arrive."""
