"""Structured Streaming operators: incremental signals and final bars as data arrives."""
