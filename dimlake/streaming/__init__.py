"""Structured Streaming jobs that update tables incrementally. Each resumes from its checkpoint."""
