"""Structured Streaming jobs that incrementally update stored tables.

A provider can correct a bar years later, so these jobs use no watermark and never drop late data.
Except for the live prediction log, output is independent of batch size, arrival order and restarts.
"""
