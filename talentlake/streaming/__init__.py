"""Structured Streaming jobs over the HR event and sales feeds."""
