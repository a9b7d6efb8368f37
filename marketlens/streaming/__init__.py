"""Structured Streaming jobs: incremental table maintenance and live monthly revenue."""
