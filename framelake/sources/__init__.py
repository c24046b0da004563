"""Readers and writers: media folders, staging CSV, the warehouse and the catalog."""
