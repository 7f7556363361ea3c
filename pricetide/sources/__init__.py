"""Readers for stored tables and landed documents, and table sinks."""
