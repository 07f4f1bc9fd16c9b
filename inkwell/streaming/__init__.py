"""Structured Streaming jobs that keep keyed state current as events arrive."""
