"""Batch jobs, one module per domain."""
