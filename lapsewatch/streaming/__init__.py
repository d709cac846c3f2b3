"""Structured Streaming jobs that update tables as exports arrive.

Exports can arrive months late and no row may be dropped, so there are no watermarks. Time advances with the latest
event date in the data, never with processing time. Results do not depend on row order or micro-batch boundaries.
"""
