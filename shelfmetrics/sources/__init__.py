"""Readers and writers for source tables, the database, delivery files and stored tables."""
