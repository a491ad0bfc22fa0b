"""Readers and writers. All paths are supplied by the caller and may be on any file system that Spark supports."""
