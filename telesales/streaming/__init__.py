"""Structured Streaming jobs over the attempt log and the sale-call log."""
