"""Structured Streaming runners that apply the package's transforms to streams."""
