"""Structured Streaming: inbox intake, stable-file detection, once-per-path hand-off and live counts."""
