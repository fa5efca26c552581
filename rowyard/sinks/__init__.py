"""Sinks that write each flush to its destination tables exactly once."""
