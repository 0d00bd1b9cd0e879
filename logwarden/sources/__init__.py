"""Data sources: stored tables, message topics and parsers for their line formats."""
