"""Structured Streaming jobs. They use no watermarks, so late data is never dropped."""
