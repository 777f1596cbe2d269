"""Structured Streaming jobs. Each takes a stream and an output folder, and resumes from its checkpoint."""
