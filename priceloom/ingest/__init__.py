"""Transformations from search pages to flat records, and from flat records to clean listings."""
