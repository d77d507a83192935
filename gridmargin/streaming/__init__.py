"""Structured Streaming and incremental maintenance of model results."""
