"""Readers for landed tables and the review store, and the sinks jobs write to."""
