"""Structured Streaming jobs that keep reports current as rows arrive."""
