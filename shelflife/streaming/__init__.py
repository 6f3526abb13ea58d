"""Structured Streaming jobs over the sales and claim feeds."""
