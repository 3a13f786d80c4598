"""Helpers that build test tables and compare results."""
