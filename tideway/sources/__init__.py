"""Readers: tables, landed files and streams."""
