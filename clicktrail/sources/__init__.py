"""Readers and writers for the clickstream tables."""
