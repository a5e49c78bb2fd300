"""Readers and writers for input tables, CSV exports, feature files and published results."""
