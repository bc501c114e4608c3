"""Structured Streaming jobs that update tables as payments, attempts and disputes arrive."""
