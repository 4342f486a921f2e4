"""Batch jobs that update stored tables. Each is safe to rerun after an interruption."""
