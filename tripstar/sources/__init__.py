"""Readers and writers of the raw feeds and of every stored layer."""
