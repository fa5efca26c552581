"""Timer-triggered micro-batch processing and stateful streaming jobs."""
