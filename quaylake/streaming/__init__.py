"""Structured Streaming jobs over arriving landed files, archives and facts."""
