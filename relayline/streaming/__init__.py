"""Structured Streaming jobs: the relay and its variants, and stream monitors."""
