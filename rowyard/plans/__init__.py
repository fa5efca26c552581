"""End-to-end pipelines from a source to the destination tables."""
