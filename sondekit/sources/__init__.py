"""Readers of landed tables and files."""
