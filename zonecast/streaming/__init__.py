"""Structured Streaming jobs that incrementally update stored tables as trips and requests arrive."""
