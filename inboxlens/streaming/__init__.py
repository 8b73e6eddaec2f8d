"""Structured Streaming jobs: resumable sync and running distinct counts."""
