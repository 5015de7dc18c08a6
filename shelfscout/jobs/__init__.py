"""Batch jobs that build, validate and publish stored tables."""
