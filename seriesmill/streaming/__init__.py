"""Structured Streaming jobs that incrementally update bars and alerts and resume from checkpoints."""
