"""Structured Streaming jobs: tails, drains per reader group, the streaming sync and monitors."""
