"""Readers and writers: typed table scans, CSV and keyed JSON, and stored stage outputs."""
