"""Streaming jobs. Each takes a session and locations, and returns its ``StreamingQuery``.

A job stores its offsets and state in a ``state`` folder. When restarted with the same folder, it
resumes without data loss or duplicates.
"""
