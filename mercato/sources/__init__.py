"""Readers and writers for the marketplace tables."""
