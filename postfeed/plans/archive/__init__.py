"""Jobs for loading, merging, auditing, searching and exporting the post archive."""
