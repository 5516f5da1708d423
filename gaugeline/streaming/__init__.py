"""Structured Streaming jobs. Each call processes all available input, checkpoints its progress and stops."""
