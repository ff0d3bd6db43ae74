"""Structured Streaming jobs over folders of arriving line files."""
