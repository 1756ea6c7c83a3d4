"""Structured Streaming versions of the daily jobs: features, alerts, trade bars, quality."""
