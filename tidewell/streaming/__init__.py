"""Structured Streaming over the heart-rate topic and the event log."""
