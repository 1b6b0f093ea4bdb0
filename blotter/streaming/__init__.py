"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one folder and resumes when restarted on that folder.
Writes are idempotent: replaying a batch after an interruption produces the same rows.
"""
