"""Batch jobs that load, merge and write tables. Each is safe to interrupt at any point and rerun."""
