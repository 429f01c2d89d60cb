"""Sinks for job output."""
