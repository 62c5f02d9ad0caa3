"""Batch jobs that read the inputs and write tables. Each is safe to rerun after an interruption."""
