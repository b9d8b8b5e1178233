"""Structured Streaming jobs: cohorts kept current as clinical records arrive."""
