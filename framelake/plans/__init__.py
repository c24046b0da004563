"""Batch jobs that compose sources and operators and persist their results."""
