"""Structured Streaming jobs over the invoice and line arrival feeds."""
