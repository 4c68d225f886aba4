"""Batch jobs that write, maintain and report on stored tables."""
