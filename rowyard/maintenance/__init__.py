"""Maintenance jobs for existing destination tables. Each is safe to interrupt and rerun."""
