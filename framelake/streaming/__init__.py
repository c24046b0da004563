"""Structured Streaming jobs that keep staging, the warehouse and live reports up to date."""
