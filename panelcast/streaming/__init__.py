"""Structured Streaming jobs: incremental merge of deliveries into kept tables."""
