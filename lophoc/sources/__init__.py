"""Typed scans, writers, file intake and JSON export of the school tables."""
