"""Readers and writers for input datasets, statement files, databases, JSON and catalog tables."""
