"""Structured Streaming jobs: write jobs and figures fed by logs read as streams."""
