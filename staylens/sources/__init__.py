"""Readers and writers for files, message topics, text lines and catalog tables."""
