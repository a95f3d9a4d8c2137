"""Readers and writers for files and streams."""
