"""Structured Streaming: continuous load, running counts and the streaming upsert view."""
