"""Batch jobs that write tables. Each takes its locations as arguments and is safe to rerun."""
