"""Batch jobs that write tables and files. Each takes its paths as arguments and is safe to rerun."""
