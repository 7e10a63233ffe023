"""Batch jobs that incrementally update stored tables as changes arrive."""
