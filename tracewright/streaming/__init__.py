"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive days late and none may be dropped, so no job sets a watermark. Results are independent
of arrival order, micro-batch boundaries and restarts.
"""
