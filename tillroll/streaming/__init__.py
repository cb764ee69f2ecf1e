"""Structured Streaming jobs that keep stores and reports up to date.

The jobs use no watermarks, because late rows must never be dropped, and their results do not
depend on micro-batch boundaries. A batch replayed after a failure skips the writes it already
completed. Each ``start_`` function returns the running query; each ``stream_`` function processes
all available data in a folder of tables and returns the result.
"""
