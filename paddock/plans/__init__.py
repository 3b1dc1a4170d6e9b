"""End-to-end jobs: each reads a tables folder, runs an operator and returns a DataFrame."""
