"""Readers for input tables and writers for published, stored and intermediate tables."""
