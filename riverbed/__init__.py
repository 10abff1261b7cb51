"""Batch and streaming data jobs on Spark SQL and Structured Streaming."""
