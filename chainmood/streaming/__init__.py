"""Structured Streaming jobs over the vendor's message feed."""
