"""Structured Streaming jobs: live current results and standings."""
