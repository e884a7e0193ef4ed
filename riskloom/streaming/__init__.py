"""Structured Streaming jobs. Each job resumes from its checkpoint and writes every row exactly once."""
