"""Structured Streaming jobs over a folder of live feed files."""
