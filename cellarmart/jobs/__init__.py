"""Batch jobs that write files and tables. Each is safe to rerun after an interruption."""
