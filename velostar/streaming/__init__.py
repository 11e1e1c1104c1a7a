"""Structured Streaming jobs over arriving rides and payments."""
