"""Structured Streaming jobs: answers and enrollment rows arrive over time and results stay current."""
