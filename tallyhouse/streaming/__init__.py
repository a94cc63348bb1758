"""Structured Streaming jobs that incrementally update stored tables.

Late-arriving financial records must not be dropped, so no job sets a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
