"""Structured Streaming jobs. Each job checkpoints to its own folder and resumes from there."""
