"""Batch jobs. Each takes its paths as arguments, persists its results, and is safe to rerun."""
