"""Structured Streaming jobs: incremental counts and scoring that survive restarts."""
