"""Readers and writers: landed tables, raw files, exports and published tables."""
