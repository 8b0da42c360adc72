"""Structured Streaming jobs over feed files and bets as they arrive."""
