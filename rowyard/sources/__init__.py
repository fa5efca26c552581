"""Data sources: subscriptions, ticks, archive files and stored tables."""
