"""Structured Streaming jobs that incrementally update published tables.

No job sets a watermark, because corrections arrive weeks late and must still be applied. The final tables do not
depend on arrival order, micro-batch boundaries or restarts.
"""
