"""Batch operators over the event, request and log tables."""
