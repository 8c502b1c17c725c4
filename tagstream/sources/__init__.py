"""Readers for the post tables, stop lists, tracked terms and landed JSON files."""
