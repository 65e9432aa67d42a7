"""Readers and writers for input tables, the JSON Lines feed, saved HTML and output tables."""
