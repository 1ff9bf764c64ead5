"""Declared schemas, table readers and writers, topics and file layout."""
