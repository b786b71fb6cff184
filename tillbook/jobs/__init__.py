"""Idempotent batch jobs that read input, apply the plans and write tables."""
