"""Batch jobs that write data. Each is safe to interrupt at any point and rerun."""
