"""Structured Streaming jobs for real-time screening and monitoring."""
