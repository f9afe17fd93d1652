"""Structured Streaming jobs: continuous raw landing and the streaming fact refresh."""
