"""Structured Streaming jobs whose output is independent of batch boundaries and restarts."""
