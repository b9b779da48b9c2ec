"""Parsers that turn raw inputs (text lines, CSV, queue messages, logs) into typed rows."""
