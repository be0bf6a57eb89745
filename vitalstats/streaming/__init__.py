"""Structured Streaming jobs with restart-safe, versioned state."""
