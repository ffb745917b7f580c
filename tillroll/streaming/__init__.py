"""Structured Streaming versions of the loads, kept current as files land."""
