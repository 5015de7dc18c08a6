"""Structured Streaming jobs over landing folders. Each can be stopped and restarted at any point."""
