"""Structured Streaming jobs: the incremental raw-table loader, continuously
maintained current-state tables and windowed counts."""
