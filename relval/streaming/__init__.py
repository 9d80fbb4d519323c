"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive years late, so no job uses a watermark or drops late data. Each job converges to
the same result as its batch counterpart, regardless of arrival order, micro-batch boundaries or restarts.
"""
