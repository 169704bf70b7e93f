"""Structured Streaming: topic sources, the order job and all-time mart state."""
