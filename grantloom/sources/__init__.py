"""Readers and writers for landed exports and interchange files."""
