"""Structured Streaming versions of the load: claims processed as their files land."""
