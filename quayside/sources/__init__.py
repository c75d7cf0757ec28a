"""Readers that yield the source envelope, and their start positions."""
