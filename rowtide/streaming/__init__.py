"""Structured Streaming jobs. Each resumes after a stop without losing or duplicating output."""
