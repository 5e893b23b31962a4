"""Structured Streaming forms of the word-count and login-risk jobs."""
