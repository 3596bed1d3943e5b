"""Readers and writers: landed tables, landing files, stored tables, the feed."""
