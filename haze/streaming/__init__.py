"""Structured Streaming jobs over the arriving feed of (re)delivered readings."""
