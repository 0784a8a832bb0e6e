"""Reusable DataFrame transformations for jobs, reports, models and streams."""
