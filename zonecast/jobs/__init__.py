"""Idempotent batch jobs that read input directories and write tables."""
