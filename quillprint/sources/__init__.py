"""Readers and writers for the archive, roster and model files, deliveries and stored tables."""
