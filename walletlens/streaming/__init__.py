"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive weeks late and none may be dropped, so no job sets a watermark. Each job's final table is
independent of input order and batch boundaries, and a job can be stopped and resumed at any point.
"""
