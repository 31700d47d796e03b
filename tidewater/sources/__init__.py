"""Readers and writers for the raw extracts and the published warehouse."""
