"""Scans and sinks of the pipeline tables."""
