"""Structured Streaming jobs for incremental processing of files and deliveries."""
