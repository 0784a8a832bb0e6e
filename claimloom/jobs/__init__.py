"""Idempotent batch jobs that write data. Each can be safely rerun after an interruption."""
