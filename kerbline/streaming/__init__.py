"""Structured Streaming jobs. None uses a watermark, because late events must never be dropped."""
