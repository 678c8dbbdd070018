"""Idempotent batch jobs that write to topics or tables."""
