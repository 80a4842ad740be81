"""Readers and writers: landed feeds, topic streams, lake tables and topic publishing."""
