"""Structured Streaming jobs that keep the warehouse up to date and resume from checkpoints."""
