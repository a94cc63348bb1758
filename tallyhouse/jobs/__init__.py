"""Batch jobs that persist their results to tables. Every job is safe to rerun."""
