"""Structured Streaming jobs over the person export."""
