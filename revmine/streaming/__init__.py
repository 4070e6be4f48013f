"""Structured Streaming jobs over arriving reviews and deliveries."""
