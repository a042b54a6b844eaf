"""Structured Streaming jobs: feeds read as they land, with checkpoints so a
restarted job neither loses nor repeats input."""
