"""Readers and writers: the landed tables, JSON files and the document schema."""
