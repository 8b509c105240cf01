"""Structured Streaming jobs that incrementally maintain tables.

The jobs never drop late data, so they use no watermarks. A table's final contents do not depend
on arrival order, micro-batch boundaries or restarts.
"""
