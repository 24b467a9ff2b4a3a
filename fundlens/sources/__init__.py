"""Readers and writers for the input tables and the holdings CSV layout."""
