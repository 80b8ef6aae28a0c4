"""Structured Streaming jobs: landed documents and fixture fetches as they arrive."""
