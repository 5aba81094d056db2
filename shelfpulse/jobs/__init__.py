"""Batch jobs. Each takes a session and data locations and has a CLI command of the same name."""
