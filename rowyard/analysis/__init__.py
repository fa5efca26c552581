"""Estimates and models for capacity planning and failure triage."""
