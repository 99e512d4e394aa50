"""Structured Streaming jobs. Each keeps its state and output in one folder and resumes from it after a restart."""
