"""Structured Streaming jobs that recover on restart without losing or duplicating results."""
