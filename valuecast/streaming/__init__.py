"""Streaming jobs over files landing in a folder, with checkpoints."""
